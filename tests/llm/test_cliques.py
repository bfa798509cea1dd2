"""Test that cliques agree with brute-force pairwise similarity and reduce the join workload."""

import random
from itertools import combinations

import pytest

from creditloom.llm import jaccard_join
from creditloom.llm.cliques import count_clique_links, find_cliques
from creditloom.llm.jaccard_join import ChosenPathJoin
from creditloom.sources.small import create_small_table
from tests.llm.corpora import documents, generate_text
from tests.llm.test_jaccard_join import (
    brute_force_components,
    collect_classes,
    apply_random_edits,
)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows that each join sends to tiles."""
    row_counts = []
    original_screen = jaccard_join.screen

    def screen_spy(members, may_link):
        row_counts.append(members.selectExpr("coalesce(sum(n_blocks), 0)").first()[0])
        return original_screen(members, may_link)

    monkeypatch.setattr(jaccard_join, "screen", screen_spy)
    return row_counts


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_all_clique_pairs_meet_similarity_threshold(spark, as_if_large, threshold):
    rng = random.Random(1)
    sets = [
        {item for item in range(60) if rng.random() > drop_rate} | {-i}
        for i, drop_rate in enumerate(
            rng.choices([0.02, 0.1, 0.4], [6, 2, 1], k=120), start=1
        )
    ]
    rows = [
        (set_id, 1 + set_id % 3, sorted(shingles), set_id % 2, 4)
        for set_id, shingles in enumerate(sets)
    ]
    schema = "id long, copies long, shingles array<long>, bucket long, n_blocks long"
    link_counts = count_clique_links(
        find_cliques(create_small_table(spark, rows, schema), threshold), 2
    ).collect()
    for bucket in (0, 1):
        members = [row for row in link_counts if row.id % 2 == bucket]
        assert 10 < len(members) < 60
        pairs = combinations((sets[row.id] for row in members), 2)
        assert min(len(a & b) / len(a | b) for a, b in pairs) >= threshold
        copies = {row.id: 1 + row.id % 3 for row in members}
        expected = {
            (set_id, sum(copies.values()) - copies[set_id], min(copies))
            for set_id in copies
        }
        assert set(map(tuple, members)) == expected


def test_tile_row_count_is_linear_in_dense_cluster_size(spark, tile_rows):
    rng = random.Random(2)
    original = generate_text(rng, 300)
    texts = [apply_random_edits(rng, original, 1) for _ in range(300)]
    # Add exact duplicates within the clique, and sets outside it that match only some members.
    texts += texts[:30] + [
        apply_random_edits(rng, original, n_edits) for n_edits in (4, 5, 6, 6, 6, 7)
    ]
    rows = list(enumerate(texts))
    join = ChosenPathJoin(recall=0.9999, bucket_limit=25, sets_per_block=10)
    expected = brute_force_components(rows)
    assert collect_classes(join.classes(documents(spark, rows))) == expected
    assert any(0 < n_links < 300 for _, n_links in expected.values())
    # Comparing all pairs of blocks would require 30 rows per set.
    assert tile_rows[0] < 4 * len(rows)
