"""Jaccard self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by the tokens of its MinHash signature. A run starts with all sets in one
bucket. A bucket samples 1 / threshold token positions on average and assigns each set to one child
bucket per sampled token, so a similar pair is expected to collide in at least one child. Children
are split recursively until they are small, and are then compared by brute force. The probability
that a run finds a pair depends on the depth reached, and runs are added to meet the target recall.

Dense buckets, in which nearly all sets are similar, cannot be split. Each is processed once for all
the runs that find it. In a large one, the sets near the centre form a clique, whose links are
counted in linear time. The remaining sets are compared with the whole bucket, in tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import seeded_hash, seeded_uniform
from creditloom.llm.cliques import count_clique_links, find_cliques
from creditloom.llm.linking import Items, verify_candidates, assign_block, screen
from creditloom.llm.relations import with_join_hint, lookup_join, store_compactly
from creditloom.llm.shingles import (
    SIGNATURE_TOKENS,
    TOKEN_BYTES,
    compute_set_digests,
    compute_intersection_sizes,
    build_shingle_sets,
    compute_minhash_signatures,
)
from creditloom.llm.texts import as_lists, unpack_binaries, sizes_to_offsets, map_texts
from creditloom.settings import SEED
from creditloom.sources.scratch import store
from creditloom.sources.tables import union_by_name

_SHINGLES_PER_BLOCK = 1_000_000
_ROWS_PER_CHUNK = 32
# Finding a clique shuffles each set about as often as tiling a dense bucket of this many blocks.
_CLIQUE_COST_IN_BLOCKS = 4
# Runs execute in batches. The first batch is sized for this path depth.
_EXPECTED_DEPTH = 6
# A bucket is not split if its sampled sets' mean agreement reaches this fraction of the threshold.
_ALIKE, _SAMPLED_SETS = 0.9, 6
# Fraction of the false negative budget allocated to the signature prefilter.
_SCREENING_SHARE = 0.01

_SKETCH_SCHEMA = "digest binary, size long, signature binary, sketch binary"


def _get_signature_token(signature: Column, position: Column) -> Column:
    return F.substring(
        signature, (position * TOKEN_BYTES + 1).cast("int"), F.lit(TOKEN_BYTES)
    )


def _mean_agreement(signature_columns: list[str]) -> Column:
    pairs = list(combinations(map(F.col, signature_columns), 2))

    def add_matches(total: Column, pos: Column) -> Column:
        return sum(
            (
                (_get_signature_token(a, pos) == _get_signature_token(b, pos)).cast(
                    "int"
                )
                for a, b in pairs
            ),
            total,
        )

    positions = F.sequence(F.lit(0), F.lit(SIGNATURE_TOKENS - 1))
    return F.aggregate(positions, F.lit(0), add_matches) / (
        len(pairs) * SIGNATURE_TOKENS
    )


def _compute_bucket_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("size").alias("total")
    )


def _group_by_set(members: DataFrame) -> DataFrame:
    """Collect the bucket memberships of each `id` into `places`. A set has a few per run."""
    membership = F.struct(*members.drop("id").columns)
    return members.groupBy("id").agg(F.collect_list(membership).alias("places"))


def _merge_crowds(members: DataFrame) -> DataFrame:
    """Merge each dense bucket into the first that has most of its sets, as runs overlap heavily."""
    materialise = partial(store_compactly, n_rows=members.count())
    first_buckets = _group_by_set(members).select(
        F.array_min("places.bucket").alias("first"), "places"
    )
    overlaps = (
        first_buckets.select("first", F.inline("places"))
        .groupBy("bucket", "n", "first")
        .count()
    )
    merge_targets = materialise(
        overlaps.filter("2 * count > n").select("bucket", "first")
    )
    with_targets = lookup_join(
        members, merge_targets, "bucket", merge_targets.count(), spread_by="id"
    )
    merged = materialise(
        with_targets.selectExpr(
            "coalesce(first, bucket) AS bucket", "id", "size"
        ).distinct()
    )
    sizes = materialise(_compute_bucket_sizes(merged))
    return lookup_join(merged, sizes, "bucket", sizes.count(), spread_by="id")


def _find_candidate_pairs(
    min_agreeing: int, tile: pa.RecordBatch, left: slice, right: slice
) -> np.ndarray:
    """Flag pairs with enough matching sketch positions, only in the first bucket they share."""
    sketches = unpack_binaries(tile["sketch"], np.uint8)[0].reshape(len(tile), -1)
    chunks = (
        sketches[left][start : start + _ROWS_PER_CHUNK, np.newaxis] == sketches[right]
        for start in range(0, len(sketches[left]), _ROWS_PER_CHUNK)
    )
    is_candidate = np.concatenate(
        [matches.sum(axis=2, dtype=np.uint8) >= min_agreeing for matches in chunks]
    )
    if left == right:
        np.fill_diagonal(is_candidate, False)
    return (
        is_candidate & (compute_intersection_sizes(tile["earlier"], left, right) == 0)
        if is_candidate.any()
        else is_candidate
    )


def _make_jaccard_verifier(threshold: float, tile: pa.RecordBatch):
    intersection_sizes = compute_intersection_sizes(tile["shingles"])
    sizes = np.diff(tile["shingles"].offsets.to_numpy())

    def are_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        n_shared = intersection_sizes[row, candidates]
        return n_shared / (sizes[row] + sizes[candidates] - n_shared) >= threshold

    return are_similar


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links near-duplicate documents by the Jaccard similarity of `shingle_words`-word shingles.

    Every link is verified on the full shingle sets. A pair exactly at `threshold` is found with
    probability at least `recall`. The probability rises for more similar pairs or shorter paths.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.995
    # Buckets up to `bucket_limit` are not split. Those over `sets_per_block` are compared in tiles.
    bucket_limit: int = 400
    sets_per_block: int = 1500
    seed: int = SEED

    def __post_init__(self):
        sizes = (self.shingle_words, self.bucket_limit)
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and min(sizes) >= 1):
            raise ValueError(f"settings out of range: {self}")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links` and `kept` for each (doc_id, text) document.

        `n_links` counts the other documents similar to it, including exact duplicates. `class_id`
        is the smallest id in its connected component, and `kept` marks the document with that id.

        Case and whitespace differences are ignored. A text shorter than one shingle links only to
        its exact duplicates, and a null text or one without words is never linked. Rows with a null
        id are dropped. Rows that share an id are deduplicated deterministically. Other columns are
        ignored.
        """
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        sketched = map_texts(
            "text", lambda: self._sketch, _SKETCH_SCHEMA, max_bytes=256 << 10
        )
        items = Items.of(
            texts.select("id", sketched.alias("set")).select("id", "set.*")
        )
        return items.classes(self._links(texts, items.distinct)).selectExpr(
            "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, with the smallest id and all input columns.

        Rows with a null id cannot be linked and are all retained.
        """
        duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
        components = self.classes(docs).join(duplicate_ids, "doc_id", "left")
        affected = components.filter("NOT kept OR count > 1").select("doc_id", "kept")
        affected_ids = store_compactly(affected, docs.count())
        n_affected, n_duplicate_ids = affected_ids.agg(
            F.count("*"), F.count_if("kept")
        ).first()

        rows = docs.select("doc_id", F.struct("*").alias("row"))
        deduplicated = rows.join(
            with_join_hint(affected_ids, n_affected), "doc_id", "anti"
        )
        if n_duplicate_ids:
            duplicates = rows.join(
                with_join_hint(affected_ids.filter("kept"), n_duplicate_ids),
                "doc_id",
                "semi",
            )
            canonical_row = F.min_by("row", F.xxhash64(F.to_json("row")))
            deduplicated = deduplicated.union(
                duplicates.groupBy("doc_id").agg(canonical_row)
            )
        return deduplicated.select("row.*")

    def miss_probability(self, depths: list[int]) -> float:
        """Return the probability that runs of the given depths all miss a pair at the threshold."""
        agreement_pmf = self._agreement_odds()
        agreement = np.linspace(0, 1, SIGNATURE_TOKENS + 1)
        p_extra, min_fanout = math.modf(1 / self.threshold)
        p_miss = np.ones_like(agreement)
        for depth in depths:
            p_survival = np.ones_like(agreement)
            for _ in range(depth):
                p_child_miss = 1 - agreement * p_survival
                p_survival = 1 - p_child_miss**min_fanout * (
                    1 - p_extra + p_extra * p_child_miss
                )
            p_miss *= 1 - p_survival
        p_miss[: self._min_agreeing()] = 1
        return float(agreement_pmf @ p_miss)

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the signature match count for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def _min_agreeing(self) -> int:
        miss_budget = _SCREENING_SHARE * (1 - self.recall)
        return int(np.searchsorted(np.cumsum(self._agreement_odds()), miss_budget))

    def _sketch(self, texts: list[str]) -> list:
        sets = build_shingle_sets(texts, self.shingle_words)
        signatures = compute_minhash_signatures(sets, self.seed)
        packed = (
            [row.tobytes() for row in rows]
            for rows in (signatures, signatures.astype(np.uint8))
        )
        return [compute_set_digests(sets), list(map(len, sets)), *packed]

    def _shingle(self, texts: list[str]) -> list:
        sets = build_shingle_sets(texts, self.shingle_words)
        shingles = as_lists(
            np.concatenate(sets).view(np.int64), sizes_to_offsets(list(map(len, sets)))
        )
        return [compute_set_digests(sets), shingles]

    def _links(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return (id, n_links, root) rows that together count every link between `sets` once."""
        small, dense = self._final_buckets(sets)
        if dense is None:
            return self._brute_force(texts, sets, small)
        is_large = F.col("n_blocks") > _CLIQUE_COST_IN_BLOCKS
        large = dense.filter(is_large)
        small = small.union(dense.filter(~is_large))
        n_members, n_large = large.agg(F.count("*"), F.count_distinct("bucket")).first()
        if not n_large:
            return self._brute_force(texts, sets, small)

        # Assign each set only to its largest dense bucket, so no pair is in two cliques.
        largest_bucket = F.max(F.struct("n_blocks", "bucket")).alias("crowd")
        assignments = large.groupBy("id").agg(largest_bucket).select("id", "crowd.*")
        members = store(
            self._whole_sets(texts, sets, assignments).join(
                assignments.hint("shuffle_hash"), "id"
            )
        )
        cliques = store_compactly(find_cliques(members, self.threshold), n_members)
        buckets = union_by_name([small, self._around_cliques(large, cliques, n_large)])
        pairwise_links = self._brute_force(texts, sets, buckets, cliques)
        return pairwise_links.union(count_clique_links(cliques, n_large))

    def _n_blocks(self, n_sets: Column, n_shingles: Column) -> Column:
        return F.ceil(
            F.greatest(n_sets / self.sets_per_block, n_shingles / _SHINGLES_PER_BLOCK)
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Partition each bucket into blocks for all-pairs comparison."""
        n_blocks = self._n_blocks(F.col("n"), F.col("total")).alias("n_blocks")
        with_block_counts = members.select("bucket", "id", "size", n_blocks)
        return with_block_counts.withColumn("block", assign_block("n_blocks"))

    def _around_cliques(
        self, dense_members: DataFrame, cliques: DataFrame, n_buckets: int
    ) -> DataFrame:
        """Reassign blocks so clique blocks come last and are compared only with non-clique ones."""
        members = dense_members.join(cliques, "id", "left")
        in_clique = F.col("clique").eqNullSafe(F.col("bucket"))
        block_counts = (
            self._n_blocks(
                F.count_if(condition), F.sum(F.when(condition, F.col("size")))
            ).alias(name)
            for name, condition in (("n_open", ~in_clique), ("n_settled", in_clique))
        )
        layouts = members.groupBy("bucket").agg(*block_counts)
        n_other_blocks = F.col("n_open")
        n_clique_blocks = F.col("n_settled")
        block = F.when(
            in_clique, n_other_blocks + assign_block(n_clique_blocks)
        ).otherwise(assign_block(n_other_blocks))
        n_blocks = F.when(in_clique, n_other_blocks).otherwise(
            n_other_blocks + n_clique_blocks
        )
        with_layouts = lookup_join(
            members, layouts, "bucket", n_buckets, spread_by="id"
        ).filter(n_other_blocks > 0)
        return with_layouts.select(
            "bucket", "id", n_blocks.alias("n_blocks"), block.alias("block")
        )

    def _final_buckets(self, sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the members of small and dense buckets, adding runs until `recall` is met."""
        depths, small, dense = [], [], []
        while self.miss_probability(depths) > 1 - self.recall:
            runs = range(len(depths), len(depths) + self._runs_wanted(depths))
            levels = list(self._follow_paths(sets, runs))
            depths += len(runs) * [len(levels)]
            small += [members for members, _ in levels]
            dense += [members for _, members in levels if members is not None]
        merged = self._in_blocks(_merge_crowds(union_by_name(dense))) if dense else None
        return self._in_blocks(union_by_name(small)), merged

    def _runs_wanted(self, depths: list[int]) -> int:
        """Return how many more runs `recall` requires, assuming none exceeds the expected depth."""
        expected_depth = max(depths, default=_EXPECTED_DEPTH)
        miss_probs = (
            self.miss_probability(depths + n_runs * [expected_depth])
            for n_runs in count()
        )
        return next(
            n_runs
            for n_runs, p_miss in enumerate(miss_probs)
            if p_miss <= 1 - self.recall
        )

    def _follow_paths(
        self, sets: DataFrame, runs: range
    ) -> Iterator[tuple[DataFrame, DataFrame | None]]:
        """Split the buckets of all `runs`, yielding small and dense bucket members per level."""
        roots = F.array(*(seeded_hash(self.seed, "run", F.lit(run)) for run in runs))
        signatures = sets.select("id", "signature")
        active = sets.select(
            "id", "size", "signature", F.explode(roots).alias("bucket")
        )
        is_large = F.col("n") > self.bucket_limit
        n_active = sets.count() * len(runs)
        while True:
            materialise = partial(store_compactly, n_rows=n_active)
            assignments = active.select(
                "id", "size", F.explode(self._children()).alias("bucket")
            )
            bucket_sizes = materialise(
                _compute_bucket_sizes(assignments).filter("n > 1")
            )
            n_buckets, n_large, n_active = bucket_sizes.agg(
                F.count("*"), F.count_if(is_large), F.sum(F.when(is_large, F.col("n")))
            ).first()
            members = materialise(
                lookup_join(
                    assignments, bucket_sizes, "bucket", n_buckets, "id"
                ).filter("n > 1")
            )
            if not n_large:
                yield members, None
                return

            # Join each signature once, even if its set is in large buckets in several runs.
            with_signatures = signatures.join(
                with_join_hint(_group_by_set(members.filter(is_large)), n_active), "id"
            )
            large = store(with_signatures.select("id", "signature", F.inline("places")))
            dense_buckets = materialise(self._alike_buckets(large))
            flagged = lookup_join(
                large,
                dense_buckets,
                "bucket",
                n_dense := dense_buckets.count(),
                spread_by="id",
            )
            # Materialise to avoid recomputing this join, as merging reads it several times.
            dense_members = (
                materialise(flagged.filter("is_alike").select(members.columns))
                if n_dense
                else None
            )
            yield members.filter(~is_large), dense_members
            if n_dense == n_large:
                return
            active = flagged.filter("is_alike IS NULL")
            signatures = large.select("id", "signature").distinct()

    def _children(self) -> Column:
        """Return a set's child buckets, one per position sampled by its current bucket."""
        bucket = F.col("bucket")
        n_sampled = F.floor(
            1 / self.threshold + seeded_uniform(self.seed, "fan-out", bucket)
        )

        def get_child_bucket(sample_index: Column) -> Column:
            position = F.pmod(F.xxhash64(bucket, sample_index), F.lit(SIGNATURE_TOKENS))
            return F.xxhash64(
                bucket, sample_index, _get_signature_token(F.col("signature"), position)
            )

        return F.transform(F.sequence(F.lit(1), n_sampled), get_child_bucket)

    def _alike_buckets(self, members: DataFrame) -> DataFrame:
        """Find dense buckets, where splitting would leave about as many pairs to compare."""
        names = [f"sample_{i}" for i in range(_SAMPLED_SETS)]
        sort_keys = {name: F.xxhash64("bucket", "id", F.lit(name)) for name in names}
        sample_columns = [
            F.min_by("signature", key).alias(name) for name, key in sort_keys.items()
        ]
        sampled = members.groupBy("bucket").agg(*sample_columns)
        dense_buckets = sampled.filter(
            _mean_agreement(names) >= _ALIKE * self.threshold
        )
        return dense_buckets.select("bucket", F.lit(True).alias("is_alike"))

    def _brute_force(
        self,
        texts: DataFrame,
        sets: DataFrame,
        buckets: DataFrame,
        cliques: DataFrame | None = None,
    ) -> DataFrame:
        """Find candidate pairs in each bucket by sketch, then verify them on the full sets.

        A set ends up in a few buckets per run. Cliques are treated as preceding every bucket, so
        pairs within a clique are skipped.
        """
        memberships = F.collect_list(F.struct("bucket", "block", "n_blocks")).alias(
            "own"
        )
        members = (
            buckets.groupBy("id")
            .agg(memberships)
            .join(sets.select("id", "sketch"), "id")
        )
        earlier_buckets = F.filter("own.bucket", lambda other: other < F.col("bucket"))
        if cliques is not None:
            clique_keys = cliques.select(
                "id", seeded_hash(self.seed, "clique", "clique").alias("clique")
            )
            members = members.join(clique_keys, "id", "left")
            earlier_buckets = F.array_compact(
                F.array_append(earlier_buckets, F.col("clique"))
            )
        members = members.select("*", F.inline("own")).withColumn(
            "earlier", earlier_buckets
        )
        candidates = screen(
            members.drop("own", "clique"),
            partial(_find_candidate_pairs, self._min_agreeing()),
        )
        with_shingles = candidates.join(self._whole_sets(texts, sets, candidates), "id")
        return verify_candidates(
            with_shingles, partial(_make_jaccard_verifier, self.threshold)
        )

    def _whole_sets(
        self, texts: DataFrame, sets: DataFrame, selected_ids: DataFrame
    ) -> DataFrame:
        """Recompute shingles for `selected_ids`. Storing them all takes more space than the text."""
        selected_sets = sets.select("id", "digest", "copies").join(
            selected_ids, "id", "semi"
        )
        lookup = store_compactly(selected_sets, sets.count())
        shingled = map_texts(
            "text", lambda: self._shingle, "digest binary, shingles array<long>"
        )
        with_shingles = texts.join(
            with_join_hint(lookup, lookup.count()), "id"
        ).withColumn("set", shingled)
        matched = with_shingles.filter("digest = set.digest").select(
            "id", "copies", "set.shingles"
        )
        return matched.dropDuplicates(["id"])
