"""Test Stupid Backoff against a recursive reference implementation over in-memory counts."""

import math
import random
from collections import Counter

import pytest
import regex

from creditloom.llm import jobs
from creditloom.llm.backoff_lm import StupidBackoff
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows


def tokens(text: str | None) -> tuple[str, ...]:
    lowercased = "".join(char.lower()[0] for char in text or "")
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", lowercased))


def count_ngrams(texts, order: int) -> Counter:
    """Count n-grams up to `order`. The empty n-gram holds the total word count."""
    return Counter(
        words[start : start + n]
        for words in map(tokens, texts)
        for start in range(len(words))
        for n in range(min(order, len(words) - start) + 1)
    )


def reference_scores(rows, model: StupidBackoff, corpus=None) -> list[dict]:
    counts = count_ngrams([row[1] for row in corpus or rows], model.order)
    expected = []
    for doc_id, text in rows:
        words, held_out_counts = tokens(text), count_ngrams(
            [] if corpus else [text], model.order
        )

        def score_ngram(ngram: tuple) -> tuple[float, int]:
            if not ngram:
                return 1 / max(counts[()] - held_out_counts[()], 1), 0
            if count := counts[ngram] - held_out_counts[ngram]:
                return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]]), len(
                    ngram
                )
            lower_order_score, n = score_ngram(ngram[1:])
            return model.backoff * lower_order_score, n

        scores = [
            score_ngram(words[max(end - model.order, 0) : end])
            for end in range(1, len(words) + 1)
        ]
        log10_score, matches_by_order = sum(
            math.log10(score) for score, _ in scores
        ), Counter(n for _, n in scores)
        expected.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "log10_score": float(log10_score),
                "n_matched": [matches_by_order[n] for n in range(model.order + 1)],
                "perplexity": 10 ** (-log10_score / len(words)) if words else None,
            }
        )
    return expected


def test_score_matches_hand_computed_example(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "A b, d")])
    (actual,) = (
        StupidBackoff().score(documents(spark, [(3, "a b d c x")]), corpus).collect()
    )
    assert actual.log10_score == pytest.approx(
        math.log10(2 / 6 * 1 * 0.5 * 0.4**2 / 6 * 0.4**3 / 6)
    )
    assert actual.n_matched == [1, 2, 1, 1]


@pytest.mark.parametrize(("order", "max_fan_out"), [(1, 100), (4, 100), (3, 4)])
def test_leave_one_out_scores_match_reference_across_blocks_and_fan_outs(
    spark, order, max_fan_out
):
    rng = random.Random(order)
    model = StupidBackoff(order, words_per_block=400, max_fan_out=max_fan_out)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(60)]
    rows = [
        *enumerate([*texts, *["the the the"] * 40, generate_text(rng, 20_000)]),
        *make_edge_case_documents(500),
    ]
    actual = model.score(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(actual, reference_scores(rows, model))


def test_uses_counts_from_separate_corpus(spark):
    rng = random.Random(3)
    model = StupidBackoff(backoff=0.3)
    corpus = [(doc_id, generate_text(rng, 300)) for doc_id in range(20)]
    rows = [
        (0, generate_text(rng, 200)),
        (1, generate_text(rng, 200, "bb")),
        (2, corpus[0][1]),
    ]
    expected = reference_scores(rows, model, corpus)
    assert_same_rows(
        model.score(documents(spark, rows), documents(spark, corpus)), expected
    )
    assert (
        expected[2]["perplexity"]
        < expected[0]["perplexity"]
        < expected[1]["perplexity"]
    )

    counts = count_ngrams([text for _, text in corpus], 3)
    count_histogram = Counter(
        (row.n, row["count"])
        for row in model.counts(documents(spark, corpus)).collect()
    )
    assert count_histogram == Counter(
        (len(ngram), count) for ngram, count in counts.items() if ngram
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "all alone")]], ids=["none", "null", "one"]
)
def test_handles_empty_and_single_document_corpora(spark, rows):
    assert_same_rows(
        StupidBackoff().score(documents(spark, rows)),
        reference_scores(rows, StupidBackoff()),
    )


def test_job_matches_reference_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(small_dir, "documents")
    ]
    assert_same_rows(
        jobs.backoff_scores(spark, small_dir), reference_scores(rows, StupidBackoff())
    )
