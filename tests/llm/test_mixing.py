"""Test that source targets match iterative reallocation and mixes meet their exact word counts."""

import random
import re
from collections import Counter

import pytest

from creditloom.llm import jobs
from creditloom.llm.mixing import named_weights, plan_mix
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def count_words_by_source(rows) -> Counter:
    totals = Counter()
    for _, text, _, source in rows:
        totals[source] += len(words_of(text))
    return totals


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        ["big", "Tiny", "b", "é", "😀", "￮", "", None], [40, 1, 9, 4, 9, 6, 5, 8], k=400
    )
    generated_rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(*row, None, "b") for row in make_edge_case_documents(1000)]
    return [
        *generated_rows,
        *edge_case_rows,
        (2000, None, None, "void"),
        *[(3000, "all the\nsame  row", None, "twins")] * 200,
    ]


def test_sampled_word_counts_match_source_targets(spark, rows):
    sizes = count_words_by_source(rows)
    sources = [*sorted(sizes.keys() - {None}), None]
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = reference_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    assert {targets[source] == 2 * sizes[source] for source in sources} == {True, False}

    shares_df = jobs.plan_training_mix(documents(spark, rows)).shares
    actual = shares_df.collect()
    sampled_words = Counter()
    n_truncated = Counter()
    assert Counter(row[:2] for row in actual) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
        n_truncated[row.source] += row.taken % max(row.size, 1) > 0
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    assert max(n_truncated.values()) == 1
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(shares_df)
    )
    assert_same_rows(
        jobs.plan_training_mix(documents(spark, rows[::-1]).repartition(3)).shares,
        shares_df,
    )


def test_mix_matches_planned_word_counts_and_preserves_columns(
    spark, rows, as_if_large
):
    docs = with_conflicting_columns(documents(spark, rows))
    weighting = named_weights(
        {"big": 5, "twins": 2.3, "Tiny": 9, None: 1, "é": 0}, default=1
    )
    mix = plan_mix(docs, weighting, total_share=1.2, max_epochs=3.5)
    mixed_df = mix.documents()
    planned_counts = Counter()
    for row in mix.shares.collect():
        planned_counts[row.doc_id] += row.taken

    texts = {row[0]: row[1] for row in rows}
    actual_counts = Counter()
    for row in mixed_df.collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and row["a.b"] == "my a.b"
            and row.key == "my key"
        )
        assert row.source != "é"
        actual_counts[row.doc_id] += len(words_of(row.text))
    assert mixed_df.dtypes == docs.dtypes and actual_counts == planned_counts
    assert abs(actual_counts.total() - 1.2 * count_words_by_source(rows).total()) < 5


def test_sampling_order_is_random_and_depends_on_seed(spark):
    docs = documents(spark, [(doc_id, "word", None, "only") for doc_id in range(600)])
    first_sample, second_sample = (
        {
            row.doc_id
            for row in plan_mix(
                docs, named_weights({"only": 1}), 0.5, seed=seed
            ).shares.collect()
            if row.taken
        }
        for seed in (1, 2)
    )
    assert (
        len(first_sample) == len(second_sample) == 300
        and 110 < len(first_sample & second_sample) < 190
    )
    assert 110 < len(first_sample & set(range(300))) < 190


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_documents(spark, rows):
    mix = jobs.plan_training_mix(documents(spark, rows))
    assert [row[1:5] for row in mix.shares.collect()] == [(0, 0, 0.0, 0)] * len(rows)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="0 or more"):
        named_weights({"a": -1})
