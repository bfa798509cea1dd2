"""Test quality rule counts against a Python reference, and host rejection on synthetic hosts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import jobs
from creditloom.llm.host_quality import (
    ANY_RULE,
    BetaPrior,
    domain,
    evaluate_quality,
    measure,
)
from creditloom.llm.statements import DOCUMENT_QUALITY_SQL
from creditloom.sources.small import create_small_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql


def reference_counts(doc_id: int | None, text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    passage = " ".join("abcdefghi")
    filler = [f"w{i}" for i in range(42)]
    texts = [" ".join(rng.choices("ab", k=size)) for size in (7, 8, 9, 16, 40, 90)]
    texts += [
        "a " * 8,
        "a " * 9,
        "<#> a|b 5% *\n x\nx\nx \nx",
        generate_text(rng, 60_000) * 2,
    ]
    # Exactly 30% of the words repeat in the first of these, and slightly more in the second.
    texts += [" ".join([passage, *filler[start:], passage]) for start in (0, 1)]
    rows = [*enumerate(texts), *make_edge_case_documents(100)]
    expected = [reference_counts(*row) for row in rows]
    actual = evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).documents
    assert_same_rows(actual.select(*expected[0]), expected)
    assert [row["base_failed"] for row in expected[len(texts) - 2 : len(texts)]] == [
        False,
        True,
    ]
    assert actual.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_host_rejection_requires_enough_evidence_and_drops_passing_pages(
    spark, as_if_large
):
    rng = random.Random(2)
    page_counts = {f"https://site{i}.example/page": (38, 2) for i in range(12)}
    page_counts |= {"http://WWW.Spam.example:80/a?b": (3, 30), "spam.example": (1, 10)}
    page_counts |= {"https://unlucky.example": (1, 2), None: (1, 30)}
    pages = [
        (generate_text(rng, 50) if i < n_passing else "buy now", None, url)
        for url, (n_passing, n_failing) in page_counts.items()
        for i in range(n_passing + n_failing)
    ]
    result = evaluate_quality(
        documents(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    )
    hosts = {row.host: row for row in result.hosts.collect()}
    assert [host for host, row in hosts.items() if row.host_rejected] == [
        "spam.example"
    ]
    assert (hosts["spam.example"].n_documents, hosts["spam.example"].n_too_short) == (
        44,
        40,
    )

    mean, strength = result.priors[ANY_RULE]
    assert mean == pytest.approx((12 * 2 / 40 + 40 / 44 + 2 / 3) / 14)
    assert hosts["unlucky.example"].any_rule_rate == pytest.approx(
        (2 + mean * strength) / (3 + strength)
    )
    retained_counts = Counter(
        row.host for row in result.documents.collect() if row.kept
    )
    assert [
        retained_counts[host]
        for host in ("spam.example", "unlucky.example", "site0.example", None)
    ] == [0, 1, 38, 1]


def test_method_of_moments_recovers_beta_prior():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 60, 20_000)
    rates = rng.binomial(sizes, rng.beta(3, 12, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(), (1 / sizes).mean())
    assert prior == pytest.approx((0.2, 15), rel=0.1)


def test_extracts_normalized_domain(spark):
    cases = {
        "https://user@M.News.example.:8080/x#y": "news.example",
        "http://[::1]/": "[::1]",
        "ftp://a.example?q=http://b.example": "a.example",
        " Src7 ": "src7",
        "": None,
        None: None,
    }
    origins_df = create_small_table(spark, zip(cases), "origin string")
    assert dict(origins_df.select("origin", domain("origin")).collect()) == cases


def test_handles_empty_input(spark):
    result = evaluate_quality(documents(spark, []))
    assert result.documents.isEmpty() and result.hosts.isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(DOCUMENT_QUALITY_SQL, small_dir)
    assert_same_rows(jobs.document_quality(spark, small_dir), expected)


def test_texts_are_tokenized_once_in_jvm_without_shuffle(spark, small_dir):
    plan = get_physical_plan(
        measure(spark.read.parquet(f"{small_dir}/documents.parquet"), "source")
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert len(re.findall(r"regexp_extract_all\(coalesce", plan)) == 1
