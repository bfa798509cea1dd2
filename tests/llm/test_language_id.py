"""Test Kneser-Ney models against a reference, and language identification on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import jobs
from creditloom.llm.kneser_ney import (
    ALPHABET_SIZE,
    extract_char_ngrams,
    compute_cross_entropies,
    estimate_char_model,
)
from creditloom.llm.language_id import LanguageIdentifier
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_stored_rows


def extract_ngrams(text: str, order: int) -> list[str]:
    symbols = " " * (order - 1) + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[start : start + order] for start in range(len(symbols) - order + 1)]


def kneser_ney(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_cross_entropies_match_reference(order):
    rng = random.Random(order)
    training_texts = [generate_text(rng, 40), "", generate_text(rng, 30, "bb")]
    distinct_ngrams, ngram_ids, _ = extract_char_ngrams(training_texts, order)
    counts = Counter(
        ngram for text in training_texts for ngram in extract_ngrams(text, order)
    )

    texts = [generate_text(rng, 12), "7", "Ka, ЖУК!", "a"]
    entropies, lengths = compute_cross_entropies(
        [estimate_char_model(distinct_ngrams, np.bincount(ngram_ids))], texts
    )
    for text, entropy, length in zip(texts, entropies[:, 0], lengths):
        expected = [
            -math.log2(kneser_ney(ngram, counts))
            for ngram in extract_ngrams(text, order)
        ]
        assert (entropy * length, length) == (
            pytest.approx(sum(expected)),
            len(expected),
        )

    seen_symbols = {ngram[-1] for ngram in counts}
    context = " ka"[4 - order :]
    unseen_mass = (ALPHABET_SIZE - len(seen_symbols)) * kneser_ney(
        context + "ж", counts
    )
    assert unseen_mass + sum(
        kneser_ney(context + symbol, counts) for symbol in seen_symbols
    ) == pytest.approx(1)


def collect_predictions(identifier: LanguageIdentifier, docs) -> list:
    return (
        docs.select("*", identifier.identify().alias("result"))
        .select("text", "lang", "result.*")
        .collect()
    )


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = random.Random(1)
    langs = ["aa"] * 900 + ["bb"] * 100 + ["cc"] * 3
    rows = [
        (doc_id, generate_text(rng, rng.randint(3, 120), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        *make_edge_case_documents(2000),
        (3000, "123", "digits"),
        (None, "ghost", "ghost"),
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, rows)), max_documents=150
    )


def test_rare_language_is_sampled_and_identified(spark, identifier):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 30, lang), lang)
        for doc_id in range(40)
        for lang in SYLLABLES
    ]
    predictions = collect_predictions(identifier, documents(spark, rows))
    assert identifier.languages == list(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and row.score > 0.8 and not row.rejected
        for row in predictions
    )


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(3)
    text = f"{generate_text(rng, 20_000)} {generate_text(rng, 200_000, 'bb')}"
    assert (
        collect_predictions(identifier, documents(spark, [(1, text)]))[0].lang_pred
        == "bb"
    )


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, identifier
):
    unknown_lang_texts = [
        "Это совсем другой язык. " * 5,
        "Why would they jump over the wet hedgehogs? " * 5,
    ]
    rows = [*enumerate(unknown_lang_texts), (5, "́"), *make_edge_case_documents(10)]
    predictions = collect_predictions(identifier, documents(spark, rows))
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and row.rejected >= (
                row.text in unknown_lang_texts
            )
        else:
            assert row[2:] == ("und", 0.0, None, True)


def test_fits_on_empty_or_single_document_corpus(spark):
    docs = documents(spark, [(1, "kalo mitu"), (2, "漢字漢字漢字漢字" * 20)])
    empty_model, single_doc_model = (
        LanguageIdentifier.fit(documents(spark, rows))
        for rows in ([], [(1, "ka lo", "aa")])
    )
    assert [row.lang_pred for row in collect_predictions(empty_model, docs)] == [
        "und",
        "und",
    ]
    assert [
        (row.lang_pred, row.rejected)
        for row in collect_predictions(single_doc_model, docs)
    ] == [("aa", False), ("aa", True)]
    assert collect_predictions(single_doc_model, documents(spark, [])) == []


def test_held_out_documents_are_identified_and_excluded_from_training(spark, small_dir):
    langs = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(small_dir, "documents")
    }
    held_out = [
        row
        for row in jobs.document_languages(spark, small_dir).collect()
        if row.held_out
    ]
    assert (
        len(held_out) > 30
        and np.mean([row.lang_pred == langs[row.doc_id] for row in held_out]) > 0.97
    )

    lang_with_sentinel = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), "secret"
    ).otherwise(F.col("lang"))
    assert (
        "secret"
        not in jobs.fit_languages(
            jobs.read_documents(spark, small_dir).withColumn("lang", lang_with_sentinel)
        ).languages
    )
