"""Test bin boundaries computed from packed counts against an exact rank-based reference."""

import math
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest

from creditloom.learning import cuts
from creditloom.learning.cuts import Cuts
from creditloom.sources.small import create_small_table


def reference_cuts(column, max_bins: int) -> list[float]:
    counts = Counter(float(np.float32(value)) for value in column if value is not None)
    counts_desc = sorted(counts.values(), reverse=True)
    values = sorted(counts)
    bin_sizes = [
        math.ceil(sum(counts_desc[k:]) / (max_bins - k)) for k in range(max_bins)
    ]
    bin_size = min(bin_sizes) if len(values) > max_bins else 1
    weights = [min(counts[value], bin_size) for value in values]
    cum_weights = list(accumulate(weights))
    bins = [
        (2 * end - weight) * max_bins // (2 * cum_weights[-1])
        for end, weight in zip(cum_weights, weights)
    ]
    intervals = [
        interval
        for interval, (low, high) in zip(pairwise(values), pairwise(bins))
        if low != high
    ]
    return [low + (math.sqrt(2) - 1) * (high - low) for low, high in intervals]


@pytest.mark.parametrize("max_bins", [7, 256])
def test_cuts_match_exact_rank_reference(spark, max_bins):
    samples = np.random.default_rng(3).normal(size=3000)
    columns = [
        column.tolist()
        for column in (samples, samples.clip(0), samples.round(), 1000 + samples)
    ]
    columns += [
        [None] * len(samples),
        [None if value < 0 else value**9 for value in columns[0]],
    ]
    df = create_small_table(
        spark, [(vector,) for vector in zip(*columns)], "features array<double>"
    )
    fitted = Cuts.fit(df.repartition(3), max_bins)
    expected = [
        (i, cut)
        for i, column in enumerate(columns)
        for cut in reference_cuts(column, max_bins)
    ]
    assert list(zip(fitted.features, fitted.values))[1:] == expected


def test_fit_does_not_store_one_row_per_distinct_value(spark, monkeypatch):
    stored_dfs, original_store = [], cuts.store

    def spy_store(df):
        stored_dfs.append(original_store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(cuts, "store", spy_store)
    fitted = Cuts.fit(spark.range(100_000).selectExpr("array(double(id)) AS features"))
    assert len(fitted.values) == cuts.MAX_BINS
    assert 0 < sum(df.count() for df in stored_dfs) < 200
