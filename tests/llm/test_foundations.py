"""Test the text kernels, joins, graph algorithms and calibration shared by the operators."""

import random
import re
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm.calibration import (
    fit_logistic,
    fit_inverse_temperature,
    log_softmax,
    sigmoid,
)
from creditloom.llm.components import connected_components
from creditloom.llm.relations import lookup_join, with_prefix_sums
from creditloom.llm.texts import split_spans_by_size, is_not_space, split_words
from creditloom.sources.small import create_small_table
from tests.llm.corpora import reference_components, words_of
from tests.support import get_physical_plan


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB é😀\0\t\n", max_size=30), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_match_ignoring_case(texts):
    actual = split_words(texts, is_not_space)
    expected = [words_of(text.lower()) for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(actual.hashes.tolist()))
    assert all(
        split_words([word], is_not_space).hashes == [word_hash]
        for word, word_hash in pairs
    )


def test_spans_are_size_limited_without_splitting_items():
    spans = list(split_spans_by_size(np.array([3, 0, 4, 20, 1, 1, 6]), limit=7))
    assert spans == [slice(0, 3), slice(3, 4), slice(4, 6), slice(6, 7)]


def test_lookup_join_salts_hot_key_and_is_null_safe(spark, as_if_large):
    skewed_df = spark.range(6000).selectExpr(
        "id", "IF(id < 4000, 0, nullif(id % 5, 4)) AS key"
    )
    lookup_df = create_small_table(
        spark,
        [(0, "hot"), (1, "rare"), (None, "null"), (9, "unused")],
        "key long, v string",
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        actual = (
            lookup_join(skewed_df, lookup_df, "key", 4, "id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted(row.id for row in actual) == list(range(6000))
    assert {row[1:3] for row in actual} == {
        (0, "hot"),
        (1, "rare"),
        (2, None),
        (3, None),
        (None, "null"),
    }
    assert np.bincount([row.task for row in actual]).max() < 1000


def test_prefix_sums_avoid_single_partition(spark):
    amounts = random.Random(1).choices(range(100), k=500)
    amounts_df = create_small_table(spark, enumerate(amounts), "place long, n long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sums_df = with_prefix_sums(amounts_df, ["place"], ["n"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row.n_before for row in sorted(sums_df.collect())] == [
        0,
        *accumulate(amounts),
    ][:-1]
    assert len(sums_df.inputFiles()) > 1 and re.search(
        r"hashpartitioning\(range_no", get_physical_plan(sums_df)
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(100, 200), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(-5, 40)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_table(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, (root, _) in expected.items() if node != root
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert 0.22 < fit_inverse_temperature(4 * logits, labels) < 0.28
    assert fit_inverse_temperature(np.eye(3) * 5, np.arange(3)) < 1


def test_logistic_regression_recovers_coefficients_and_stays_finite_on_separable_data():
    rng = np.random.default_rng(4)
    features = np.column_stack([np.ones(5000), rng.normal(size=5000)])
    labels = rng.random(5000) < sigmoid(features @ [-1.0, 2.0])
    assert np.allclose(
        fit_logistic(features, labels, np.ones(5000), np.zeros(2), 1),
        [-1, 2],
        atol=0.15,
    )
    assert (
        5
        < fit_logistic(features, features[:, 1] > 0, np.ones(5000), np.zeros(2), 1)[1]
        < 50
    )
