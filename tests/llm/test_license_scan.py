"""Test license family detection on notices worded differently from the templates."""

import random

import pytest

from creditloom.llm import jobs
from creditloom.llm.license_scan import LicenseScanner
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_stored_rows

# Synthetic notices and their expected license families. None matches a template verbatim.
NOTICES = {
    "Our code is made available under the Apache License 2.0.": "apache",
    "// THIS TOOL IS PROVIDED UNDER THE MIT LICENSE.": "mit",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this "
    "software and associated documentation\n# files, to deal in it.": "mit",
    "Redistribution and use in source and binary forms, with or without\n"
    "modification, are permitted.": "bsd",
    "You may share it under the GNU General Public License v2.": "gpl",
    "You may share it under the GNU Lesser General Public License v2.": "lgpl",
    "The server comes under the GNU Affero General Public License.": "agpl",
    "Photo by someone, shared under CC BY-SA 3.0.": "cc-by-sa",
    "Figures are licensed under CC BY-NC 2.5.": "cc-by-nc",
    "Reuse is allowed under CC BY 4.0.": "cc-by",
    "© 2031 Example Corp. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnicate Shared Source License.": "unknown",
    "This work is licensed under the Eclipse Public License, version 2.": "unknown",
    "The general public has the right to a fishing license.": "none",
    "My cousin teaches at MIT and runs an Apache web server.": "none",
    "The tables were all reserved under the name of the owner.": "none",
}


@pytest.fixture(scope="module")
def scanner(spark) -> LicenseScanner:
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 60)) for doc_id in range(300)
    ] + make_edge_case_documents(500)
    rows += [(doc_id, "All rights reserved.") for doc_id in range(600, 700)]
    return LicenseScanner.fit(with_conflicting_columns(documents(spark, rows)))


def test_detects_families_and_spans_of_unseen_notices(spark, scanner):
    rng = random.Random(2)
    texts = [
        f"😀 {generate_text(rng, 40)}.\n{notice}\n{generate_text(rng, 40, 'bb')}"
        for notice in NOTICES
    ]
    actual = sorted(scanner.scan(documents(spark, enumerate(texts))).collect())
    assert dict(zip(NOTICES, (row.license for row in actual))) == NOTICES
    for text, notice, row in zip(texts, NOTICES, actual):
        assert [text[match.start : match.end] for match in row.notices] == [notice] * (
            row.license != "none"
        )
        assert all(
            0 <= match.probability <= 1 and 0 <= match.template_share <= 1
            for match in row.notices
        )


def test_detects_all_notices_in_long_text(spark, scanner):
    filler = generate_text(random.Random(3), 100_000)
    text = f"Licensed under the Odd License.\n{filler}.\nReleased under the MIT License.\r\n"
    text += f"{filler} all rights reserved"
    (actual,) = scanner.scan(documents(spark, [(1, text)])).collect()
    assert [notice.family for notice in actual.notices] == [
        "unknown",
        "mit",
        "proprietary",
    ]
    assert (actual.license, actual.families) == (
        "mit",
        ["mit", "proprietary", "unknown"],
    )


def test_edge_case_rows_have_no_license(spark, scanner):
    rows = make_edge_case_documents(1)
    actual = scanner.scan(with_conflicting_columns(documents(spark, rows))).collect()
    assert [tuple(row) for row in actual] == [
        (doc_id, "none", [], []) for doc_id, _ in rows
    ]
    assert scanner.scan(documents(spark, [])).isEmpty()


def test_fits_custom_templates_on_empty_corpus(spark):
    templates = {
        "house": ["Licensed under the House Rules for internal circulation"],
        "beer": ["Buy me a beer in return"],
    }
    scanner = LicenseScanner.fit(documents(spark, []), templates)
    texts = [
        "Available under the House Rules for internal circulation only.",
        "So buy me a beer in return!",
        "Hello.",
    ]
    assert [
        row.license
        for row in scanner.scan(documents(spark, enumerate(texts))).collect()
    ] == ["house", "beer", "none"]


def test_job_detects_licenses_in_sample_documents(spark, medium_dir):
    family_by_keyword = {
        "Apache": "apache",
        "MIT L": "mit",
        "GNU": "gpl",
        "BY-NC": "cc-by-nc",
        "rights reserved": "proprietary",
    }
    expected = {
        row["doc_id"]: next(
            (
                family
                for keyword, family in family_by_keyword.items()
                if keyword in row["text"]
            ),
            "none",
        )
        for row in read_stored_rows(medium_dir, "documents")
    }
    assert len(set(expected.values())) == 6
    assert (
        dict(
            jobs.document_licenses(spark, medium_dir)
            .select("doc_id", "license")
            .collect()
        )
        == expected
    )
