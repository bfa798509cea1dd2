"""Shared similarity join steps that turn buckets of items into clusters of similar items.

1. Exact duplicates are collapsed into one representative item with a count.
2. Each bucket is split into blocks, and each pair of blocks forms a tile. A task holds one tile in
   memory at a time, regardless of bucket size.
3. `screen` compares compact codes within each tile to generate candidate pairs.
4. `verify_candidates` checks those pairs exactly. Full data is shuffled only for candidate items.

Pairs are never materialized as rows. Each tile emits an item's degree and one edge to the smallest
id in its component within the tile, which is enough to compute counts and connected components.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm.components import connected_components
from creditloom.llm.relations import (
    lookup_join,
    get_shuffle_partitions,
    store_compactly,
)
from creditloom.sources.scratch import store

_TILE_KEYS = ["bucket", "tile_no"]
_ROWS_PER_BATCH = 4096

# Takes a tile and the slices of its two blocks, and returns a boolean matrix of candidate pairs.
CandidateFilter = Callable[[pa.RecordBatch, slice, slice], np.ndarray]
# Takes a tile and returns a function that checks which of a row's candidates are true matches.
PairVerifier = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches by tile. Most tiles are too small to send to Python individually."""

    def iter_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[start].tolist(), batch.slice(start, stop - start)

    for _, parts in groupby(iter_slices(), itemgetter(0)):
        first, *rest = map(itemgetter(1), parts)
        yield pa.concat_batches([first, *rest]) if rest else first


def _map_tiles(
    df: DataFrame, sort_cols: list[str], tile_fn: Callable, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for tile in _iter_tiles(batches) for row in tile_fn(tile))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    partitioned = df.repartition(get_shuffle_partitions(df), *_TILE_KEYS)
    return partitioned.sortWithinPartitions(*_TILE_KEYS, *sort_cols).mapInArrow(
        process_partition, schema
    )


def _screen_tile(may_link: CandidateFilter, tile: pa.RecordBatch) -> Iterator[tuple]:
    sides = tile["side"].to_numpy()
    is_diagonal = sides[0] == 0
    n_left = int(np.searchsorted(sides, 0))
    left, right = (
        (slice(None),) * 2 if is_diagonal else (slice(n_left), slice(n_left, None))
    )
    if not (len(sides[left]) and len(sides[right])):
        return
    pair_mask = may_link(tile, left, right)
    pair_mask = np.triu(pair_mask, 1) if is_diagonal else pair_mask
    if not (left_mask := pair_mask.any(axis=1)).any():
        return
    right_mask = pair_mask.any(axis=0)
    has_candidate = np.zeros(len(tile), bool)
    has_candidate[left] |= left_mask
    has_candidate[right] |= right_mask
    key = [tile[name][0].as_py() for name in _TILE_KEYS]
    ids = tile["id"].to_numpy()
    for position, row in enumerate(np.flatnonzero(has_candidate).tolist()):
        candidate_mask = np.zeros(len(tile), bool)
        if row < len(pair_mask):
            candidate_mask[right] = pair_mask[row]
        yield *key, position, int(ids[row]), np.packbits(
            candidate_mask[has_candidate]
        ).tobytes()


def assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def screen(members: DataFrame, may_link: CandidateFilter) -> DataFrame:
    """Return the items in each tile's candidate pairs, with a bitmask of their candidates.

    `members` has `bucket`, `id`, the codes that `may_link` reads, and the item's `block`, which
    is compared with the first `n_blocks` blocks of the bucket.
    """
    block, other = F.col("block"), F.col("other")
    tiled = members.withColumn(
        "other", F.explode(F.expr("sequence(0, n_blocks - 1)"))
    ).withColumns(
        {
            "tile_no": F.shiftleft(F.least(block, other), 32)
            + F.greatest(block, other),
            "side": F.signum(block - other).cast("byte"),
        }
    )
    schema = "bucket long, tile_no long, place int, id long, partners binary"
    tile_fn = partial(_screen_tile, may_link)
    tiles = tiled.drop("block", "n_blocks", "other")
    return store(_map_tiles(tiles, ["side", "id"], tile_fn, schema))


def _verify_tile(judge: PairVerifier, tile: pa.RecordBatch) -> Iterator[tuple]:
    are_similar = judge(tile)
    copies = tile["copies"].to_numpy()
    ids = tile["id"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = ids.copy()
    for row, mask in enumerate(tile["partners"].to_pylist()):
        candidates = np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8)))
        if len(candidates) and len(matches := candidates[are_similar(row, candidates)]):
            n_links[row] += copies[matches].sum()
            n_links[matches] += copies[row]
            if (roots[matches] != roots[row]).any():
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    yield from zip(*(column[n_links > 0].tolist() for column in (ids, n_links, roots)))


def verify_candidates(candidates: DataFrame, judge: PairVerifier) -> DataFrame:
    """Return (id, n_links, root) for each item with a verified match in each tile.

    `candidates` is the output of `screen` joined to the full item data.
    """
    schema = "id long, n_links long, root long"
    return store(
        _map_tiles(candidates, ["place"], partial(_verify_tile, judge), schema)
    )


@dataclass(frozen=True)
class Items:
    """Rows deduplicated by digest."""

    # (id, digest) of every row.
    members: DataFrame
    # Per digest: the smallest `id`, the number of `copies`, and the other columns of that row.
    distinct: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "Items":
        """Deduplicate rows of (id, digest, ...). Rows with a null digest never match.

        Rows with a null id are dropped. Rows that share an id count as one member, represented by
        their smallest digest.
        """
        df = store(df.where("id IS NOT NULL"))
        members = df.groupBy("id").agg(F.min("digest").alias("digest"))
        by_digest = members.groupBy("digest")
        representatives = by_digest.agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        distinct = df.join(representatives.hint("shuffle_hash"), ["id", "digest"])
        return cls(
            members, store(distinct.dropDuplicates(["id", "digest"])), df.count()
        )

    def classes(self, verified_links: DataFrame) -> DataFrame:
        """Return each member's `id`, degree (`n_links`) and smallest connected id (`class_id`)."""
        roots = connected_components(verified_links.select("id", "root"))
        degrees = verified_links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        linked = store_compactly(
            self.distinct.join(degrees.join(roots, "id", "left"), "id", "left")
            .selectExpr(
                "digest",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
                "coalesce(root, id) AS class_id",
            )
            .where("n_links > 0"),
            self.n_rows,
        )
        return lookup_join(
            self.members, linked, "digest", linked.count(), spread_by="id"
        ).selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_id, id) AS class_id",
        )
