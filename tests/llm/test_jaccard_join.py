"""Test the Chosen Path join against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import jaccard_join, jobs
from creditloom.llm.jaccard_join import ChosenPathJoin
from creditloom.llm.shingles import (
    compute_intersection_sizes,
    build_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm.corpora import (
    reference_components,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan, read_stored_rows


def shingles(text: str | None) -> set[tuple]:
    words = words_of((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_components(rows, threshold: float = 0.8) -> dict[int, tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    pairs = combinations([item for item in shingle_sets.items() if item[1]], 2)
    return reference_components(
        shingle_sets,
        [(a, b) for (a, x), (b, y) in pairs if len(x & y) / len(x | y) >= threshold],
    )


def collect_classes(classes_df) -> dict[int, tuple[int, int]]:
    rows = classes_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.class_id, row.n_links) for row in rows}


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] += str(rng.randrange(1000))
    return " ".join(words)


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_handles_dense_clusters_chains_and_shared_passages_with_small_buckets(
    spark, as_if_large
):
    rng = random.Random(1)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 30)
    texts = [apply_random_edits(rng, original, rng.randint(0, 2)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, 60)}" for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-20:]]
    texts += [numbered(start, start + 100) for start in range(0, 80, 8)]
    rows = list(zip(rng.sample(range(-100, 10**6), len(texts)), texts))
    join = ChosenPathJoin(recall=0.9999, bucket_limit=25, sets_per_block=25)
    assert collect_classes(
        join.classes(documents(spark, rows))
    ) == brute_force_components(rows)


def test_dense_cluster_members_are_looked_up_once(spark, monkeypatch):
    plans = []
    original_merge = jaccard_join._merge_crowds

    def merge_spy(members):
        plans.append(get_physical_plan(members))
        return original_merge(members)

    monkeypatch.setattr(jaccard_join, "_merge_crowds", merge_spy)
    rows = [(doc_id, f"{numbered(0, 200)} end{doc_id}") for doc_id in range(40)]
    actual = ChosenPathJoin(bucket_limit=10).classes(documents(spark, rows))
    assert collect_classes(actual) == brute_force_components(rows)
    assert len(plans) == 1 and "Join" not in plans[0]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    # Sharing 40 of 50 shingles gives a similarity of exactly 0.8; 39 of 50 is just below it.
    rows = [(1, numbered(0, 54)), (2, numbered(0, 44)), (3, numbered(11, 54))]
    rows += [
        (4, "Two  words"),
        (5, "two\nWORDS"),
        (6, "two words more"),
        *make_edge_case_documents(100),
        *make_edge_case_documents(200),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_components(rows)
    assert [expected[doc_id] for doc_id in range(1, 7)] == [
        (1, 1),
        (1, 1),
        (3, 0),
        (4, 1),
        (4, 1),
        (6, 0),
    ]
    assert collect_classes(ChosenPathJoin().classes(docs)) == expected

    deduplicated_df = ChosenPathJoin().deduplicate(docs)
    representative_ids = {class_id for class_id, _ in expected.values()}
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        row: 1 if row[0] else 2 for row in rows if row[0] in {None, *representative_ids}
    }


def test_meets_target_recall_with_few_runs(spark):
    rows = [
        (2 * pair_id + side, numbered(100 * pair_id, 100 * pair_id + 44 + 10 * side))
        for pair_id in range(600)
        for side in (0, 1)
    ]
    actual = collect_classes(ChosenPathJoin(recall=0.6).classes(documents(spark, rows)))
    assert 0.6 < np.mean([n_links for _, n_links in actual.values()]) < 1
    assert all(class_id // 2 == doc_id // 2 for doc_id, (class_id, _) in actual.items())


def test_miss_probability_increases_with_depth_and_decreases_with_runs():
    join = ChosenPathJoin()
    assert join.miss_probability([1]) == pytest.approx(
        0.75 * 0.2 + 0.25 * 0.2**2, abs=1e-3
    )
    assert join.miss_probability([]) == pytest.approx(1)
    assert (
        join.miss_probability([9, 9])
        > join.miss_probability([3, 3])
        > join.miss_probability([3] * 3)
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        numbered(100 * i + shift, 100 * i + 34 + shift)
        for i in range(100)
        for shift in (0, 10)
    ]
    signatures = compute_minhash_signatures(build_shingle_sets(texts, 5), seed=1)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.5, abs=0.015) and agreement.std() < 0.055


def test_intersection_sizes_for_sets_too_large_for_one_matrix_product():
    rng = random.Random(2)
    sets = [rng.sample(range(9000), size) for size in (0, 1, 4000, 5000, 7000)]
    expected = [[len(set(a) & set(b)) for b in sets[3:]] for a in sets[:3]]
    assert (
        compute_intersection_sizes(pa.array(sets), slice(3), slice(3, None)).tolist()
        == expected
    )


def test_handles_empty_input(spark):
    assert ChosenPathJoin().deduplicate(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(small_dir, "documents")
    ]
    assert collect_classes(
        jobs.similar_documents(spark, small_dir)
    ) == brute_force_components(rows)


def test_dense_cluster_members_are_joined_once_across_runs(spark, monkeypatch):
    columns = ("id", "10L AS size", "binary(repeat('alike', 1000)) AS signature")
    sets_df = spark.range(40).selectExpr(*columns)
    join_row_counts = []
    original_join = type(sets_df).join

    def join_spy(left, right, on=None, how=None):
        joined_df = original_join(left, right, on, how)
        if on == "id":
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(type(sets_df), "join", join_spy)
    _, dense_clusters_df = ChosenPathJoin(bucket_limit=10)._final_buckets(sets_df)
    assert sorted(row.id for row in dense_clusters_df.collect()) == list(range(40))
    assert join_row_counts == [40]
