"""Stupid-backoff scores (Brants et al., 2007) from the n-gram counts of a whole corpus.

Scoring is a distributed join. Documents are exploded into n-grams, which are hash-partitioned into
shards. Each shard's counts are aggregated and joined back to its n-grams, then converted to scores
and summed per document. No count is pruned and no table is broadcast.

Shuffling one row per n-gram would take many times the size of the text. Instead, documents are
batched into blocks, each block pre-aggregates its n-gram counts, and one row holds all of a block's
n-grams for one shard. This also removes skew: the most frequent n-gram costs one entry per block.
With very many shards these rows would be nearly empty, so the shuffle then runs in several stages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditloom.functions.batches import as_vectors
from creditloom.llm.relations import get_shuffle_partitions
from creditloom.llm.texts import (
    split_spans_by_size,
    extend,
    factorize,
    limit_arrow_batch_size,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
    iter_text_slices,
)
from creditloom.sources.scratch import store

# N-grams are keyed by fingerprint. With 10 ** 12 n-grams, 1 lookup in 70,000 is a hash collision.
KEY_BITS = 56
WORDS_PER_BLOCK = 1_500_000
_NGRAMS_PER_BATCH = 50_000

_BLOCK_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, vocabulary binary, words binary"
)
_NGRAMS_SCHEMA = "block long, n long, shard long, keys binary, times binary"
_JOINED_COUNTS_SCHEMA = "block long, n long, shard long, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, log10_score double, n_matched array<long>"
_SHARD_GROUP_KEYS = ["team", "n", "shard"]


def _compress_uints(values: np.ndarray) -> bytes:
    """Byte-shuffle unsigned integers (group bytes by significance) and compress them with zstd."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_uints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd"), np.uint8
    )
    return planes.reshape(8, -1).T.copy().view("<u8").ravel()


def _encode_block(
    doc_ids: list[pa.Array], sizes: list[np.ndarray], hashes: list[np.ndarray]
):
    """Dictionary-encode documents as word ids. Frequent words get low ids, which compress best."""
    words = np.concatenate(hashes)
    word_ids, unique_indices = factorize(words)
    by_frequency = np.argsort(-np.bincount(word_ids), kind="stable")
    return pa.record_batch(
        {
            "doc_ids": pa.array(
                [pa.concat_arrays(doc_ids).to_pylist()], pa.list_(pa.int64())
            ),
            "sizes": [np.concatenate(sizes)],
            "vocabulary": [words[unique_indices[by_frequency]].tobytes()],
            "words": [_compress_uints(np.argsort(by_frequency)[word_ids])],
        }
    )


def _to_blocks(
    words_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, sizes, hashes = [], [], []
    for batch in batches:
        for span, texts in iter_text_slices(
            batch["text"], min(words_per_block, 1 << 20)
        ):
            words = split_words(texts)
            doc_ids.append(batch["doc_id"][span])
            sizes.append(np.diff(words.offsets))
            hashes.append(words.hashes)
            if sum(map(len, hashes)) + sum(map(len, sizes)) >= words_per_block:
                yield _encode_block(doc_ids, sizes, hashes)
                doc_ids, sizes, hashes = [], [], []
    if doc_ids:
        yield _encode_block(doc_ids, sizes, hashes)


class _Block:
    """A decoded block of documents."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, row_idx: int = 0):
        self.sizes = rows["sizes"][row_idx].values.to_numpy()
        self.offsets = sizes_to_offsets(self.sizes)
        vocabulary = np.frombuffer(rows["vocabulary"][row_idx].as_py(), np.uint64)
        self.words = vocabulary[_decompress_uints(rows["words"][row_idx].as_py())]
        # The zero-based position of each word within its document.
        self.history = np.arange(len(self.words)) - np.repeat(
            self.offsets[:-1], self.sizes
        )

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n, mask of words that end an n-gram, n-gram keys) for each n up to `order`."""
        hashes = self.words
        for n in range(1, order + 1):
            hashes = hashes if n == 1 else extend(np.roll(hashes, 1), self.words)
            is_end = self.history >= n - 1
            yield n, is_end, hashes[is_end] >> (64 - KEY_BITS)


def _split_into_shards(
    base_row: dict, keys: np.ndarray, counts: np.ndarray, shards: range, n_shards: int
) -> pa.Table:
    """Range-partition sorted n-grams into one row per shard, out of `n_shards` equal key ranges."""
    bounds = [
        -(-idx * 2**KEY_BITS // n_shards)
        for idx in range(shards.start, shards.stop + 1)
    ]
    spans = pairwise(np.searchsorted(keys, np.array(bounds, np.uint64)))
    rows = [
        {
            **base_row,
            "shard": shard,
            "keys": _compress_uints(np.diff(keys[start:stop], prepend=np.uint64(0))),
            "times": _compress_uints(counts[start:stop]),
        }
        for shard, (start, stop) in zip(shards, spans)
        if stop > start
    ]
    return pa.Table.from_pylist(rows)


def _explode_ngrams(order: int, n_shards: int, batches: Iterator[pa.RecordBatch]):
    """Yield each block's distinct n-grams and their counts, which are 0 unless `is_counted`."""
    for batch in batches:
        for row_idx, row in enumerate(
            batch.select(["block", "is_counted"]).to_pylist()
        ):
            for n, _, keys in _Block(batch, row_idx).ngrams(order):
                keys, occurrences = np.unique(keys, return_counts=True)
                base_row = {"block": row["block"], "n": n}
                counts = occurrences * row["is_counted"]
                yield from _split_into_shards(
                    base_row, keys, counts, range(n_shards), n_shards
                ).to_batches()


def _build_count_table(
    shard: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a shard's distinct keys, their total counts and each input row's indices into them."""
    keys_per_row = [
        np.cumsum(_decompress_uints(packed)) for packed in shard["keys"].to_pylist()
    ]
    partial_counts = np.concatenate(
        [_decompress_uints(packed) for packed in shard["times"].to_pylist()]
    )
    keys, inverse = np.unique(np.concatenate(keys_per_row), return_inverse=True)
    counts = np.bincount(inverse, partial_counts).astype(np.int64)
    return (
        keys,
        counts,
        np.split(inverse, sizes_to_offsets(list(map(len, keys_per_row)))[1:-1]),
    )


def _list_counts(shard: pa.Table) -> pa.Table:
    keys, counts, _ = _build_count_table(shard)
    n = pa.repeat(shard["n"][0], len(keys))
    return pa.table({"n": n, "key": keys.astype(np.int64), "count": counts})


def _aggregate_and_reshard(fan_out: int, n_shards: int, rows: pa.Table) -> pa.Table:
    """Aggregate a block group's counts for one shard and split them into `fan_out` subshards."""
    keys, counts, _ = _build_count_table(rows)
    block_group, n, shard = (rows[name][0].as_py() for name in _SHARD_GROUP_KEYS)
    subshards = range(shard * fan_out, (shard + 1) * fan_out)
    return _split_into_shards(
        {"block": block_group, "n": n}, keys, counts, subshards, n_shards * fan_out
    )


def _concat_shard_counts(answers: pa.Table) -> np.ndarray:
    return np.concatenate(
        list(map(_decompress_uints, answers.sort_by("shard")["counts"].to_pylist()))
    )


def _join_counts(rows: pa.Table, answers: pa.Table | None = None) -> pa.Table:
    """Look up each row's n-gram counts in the next stage's `answers`, or else in local totals."""
    _, counts, indices_per_row = _build_count_table(rows)
    counts = counts if answers is None else _concat_shard_counts(answers)
    packed_counts = pa.array(
        [_compress_uints(counts[indices]) for indices in indices_per_row]
    )
    return rows.select(["block", "n", "shard"]).append_column("counts", packed_counts)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, using half the memory of `np.unique`."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int32)
    sorted_keys = keys[order]
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks


def _count_within_document(
    ngram_ids: np.ndarray, ngrams_per_doc: np.ndarray
) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    offsets = sizes_to_offsets(ngrams_per_doc)
    doc_counts = np.empty_like(ngram_ids)
    for span in split_spans_by_size(ngrams_per_doc, _NGRAMS_PER_BATCH):
        ngram_span = slice(offsets[span.start], offsets[span.stop])
        composite_keys = (
            offsets_to_segment_ids(offsets[span.start : span.stop + 1]) << 32
            | ngram_ids[ngram_span]
        )
        _, inverse, counts = np.unique(
            composite_keys, return_inverse=True, return_counts=True
        )
        doc_counts[ngram_span] = counts[inverse]
    return doc_counts


@dataclass(frozen=True)
class StupidBackoff:
    """A word n-gram model. Words are lowercased runs of letters and digits.

    A word's score is the relative frequency of the longest observed n-gram that ends in it,
    multiplied by `backoff` for each context word dropped. An out-of-vocabulary word backs off once
    more, to the frequency of a word seen once. Contexts never cross document boundaries.
    """

    order: int = 3
    backoff: float = 0.4
    # The words a task holds at a time, and the maximum shards per split. Neither affects scores.
    words_per_block: int = WORDS_PER_BLOCK
    max_fan_out: int = 8192

    def __post_init__(self):
        if self.order < 1 or self.max_fan_out < 2 or not 0 < self.backoff <= 1:
            raise ValueError(f"settings out of range: {self}")

    def counts(self, corpus: DataFrame) -> DataFrame:
        """Return the n-gram counts of all orders as rows of (n, key, count)."""
        final_stage = self._hops(self._blocks(corpus, is_counted=True))[0][-1]
        return final_stage.applyInArrow(_list_counts, "n long, key long, count long")

    def score(self, docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
        """Score every row of (doc_id, text) using the n-gram counts of `corpus`.

        Without a corpus, scoring is leave-one-out over `docs`, since a row would never back off
        if its own n-grams were counted. Returns `doc_id`, `n_words`, `log10_score`, `perplexity`
        and `n_matched`, where entry n counts the words scored by an n-gram and entry 0 counts
        out-of-vocabulary words.

        A text that is null or has no words scores 0 and has a null perplexity. Duplicate rows and
        rows with a null id are treated as separate documents. Other columns are ignored.
        """
        doc_blocks = self._blocks(docs, is_counted=corpus is None)
        corpus_blocks = (
            doc_blocks if corpus is None else self._blocks(corpus, is_counted=True)
        )
        # Blocks of a separate corpus get negative ids, as their joined counts are not needed.
        renumbered_blocks = corpus_blocks.withColumn("block", -1 - F.col("block"))
        counts_df = self._joined(
            doc_blocks if corpus is None else doc_blocks.union(renumbered_blocks)
        ).filter("block >= 0")

        n_corpus_words = _count_words(corpus_blocks)
        n_tasks = self._n_tasks(doc_blocks)
        cogrouped = _repartition_and_group(doc_blocks, n_tasks, "block").cogroup(
            _repartition_and_group(counts_df, n_tasks, "block")
        )
        scores_df = cogrouped.applyInArrow(
            lambda row, counts: self._sum(n_corpus_words, row, counts), _SCORES_SCHEMA
        )
        return scores_df.withColumn(
            "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
        )

    def _blocks(self, docs: DataFrame, is_counted: bool) -> DataFrame:
        """Encode documents into blocks and store them, so task retries read the same blocks."""
        limit_arrow_batch_size(docs.sparkSession)
        texts_df = docs.select(F.col("doc_id").cast("long"), "text")
        blocks = texts_df.mapInArrow(
            partial(_to_blocks, self.words_per_block), _BLOCK_SCHEMA
        )
        stored_blocks = store(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        return stored_blocks.withColumn("is_counted", F.lit(is_counted))

    def _n_tasks(self, blocks: DataFrame) -> int:
        return max(
            math.ceil(_count_words(blocks) / self.words_per_block),
            get_shuffle_partitions(blocks),
        )

    def _hops(self, blocks: DataFrame) -> tuple[list[GroupedData], int]:
        """Return the n-grams of each shuffle stage, in roughly block-sized groups, and the fan-out.

        Each stage uses finer shards and larger block groups (`team`). The last has one block group.
        """
        n_tasks = self._n_tasks(blocks)
        n_stages = max(1, math.ceil(math.log(n_tasks, self.max_fan_out)))
        fan_out = math.ceil(n_tasks ** (1 / n_stages))
        stages = []
        ngrams = blocks.drop("doc_ids").mapInArrow(
            partial(_explode_ngrams, self.order, fan_out), _NGRAMS_SCHEMA
        )
        for stage in range(1, n_stages + 1):
            block_group = F.pmod(
                F.xxhash64("block"), F.lit(fan_out ** (n_stages - stage))
            )
            stages.append(
                _repartition_and_group(
                    ngrams.withColumn("team", block_group), n_tasks, *_SHARD_GROUP_KEYS
                )
            )
            ngrams = _reshard_groups(stages[-1], fan_out, fan_out**stage)
        return stages, fan_out

    def _joined(self, blocks: DataFrame) -> DataFrame:
        """Join total counts back to each (block, n, shard), reversing the shuffle stages."""
        (*earlier_stages, final_stage), fan_out = self._hops(blocks)
        counts_df = final_stage.applyInArrow(
            lambda rows: _join_counts(rows), _JOINED_COUNTS_SCHEMA
        )
        for stage in reversed(earlier_stages):
            rekeyed_df = counts_df.withColumn(
                "from_shard", F.expr(f"shard DIV {fan_out}")
            )
            cogrouped = stage.cogroup(rekeyed_df.groupBy("block", "n", "from_shard"))
            counts_df = cogrouped.applyInArrow(_join_counts, _JOINED_COUNTS_SCHEMA)
        return counts_df

    def _sum(
        self, n_corpus_words: int, row: pa.Table, joined_counts: pa.Table
    ) -> pa.Table:
        """Score the documents in one block from the counts of its n-grams."""
        block = _Block(row)
        is_counted = row["is_counted"][0].as_py()
        doc_indices = offsets_to_segment_ids(block.offsets)
        context_count = np.maximum(n_corpus_words - block.sizes * is_counted, 1)[
            doc_indices
        ]
        frequency = 1 / context_count
        matched_order = np.zeros(len(doc_indices), np.int8)
        for n, is_end, keys in block.ngrams(self.order):
            if not len(keys):
                break
            ngram_counts = _concat_shard_counts(
                joined_counts.filter(pc.field("n") == n)
            )
            ngram_ids = _dense_ranks(keys)
            count = np.zeros(len(doc_indices), np.int64)
            count[is_end] = ngram_counts[ngram_ids]
            if is_counted:
                count[is_end] -= _count_within_document(
                    ngram_ids, (block.sizes - n + 1).clip(0)
                )
            # An n-gram count above its context's count can only be a hash collision.
            is_seen = (count > 0) & (count <= context_count)
            np.divide(count, context_count, out=frequency, where=is_seen)
            matched_order[is_seen], context_count = n, np.roll(count, 1)

        n_backoffs = np.minimum(block.history + 1, self.order) - matched_order
        log_scores = np.log10(frequency) + n_backoffs * math.log10(self.backoff)
        width = self.order + 1
        match_counts = np.bincount(
            doc_indices * width + matched_order, minlength=len(block.sizes) * width
        )
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_words": block.sizes,
                "log10_score": sum_segments(log_scores, block.offsets),
                "n_matched": as_vectors(match_counts.reshape(-1, width)),
            }
        )


def _repartition_and_group(rows: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Group by `keys`, fixing the partition count so Spark won't coalesce small but costly ones."""
    return rows.repartition(n_tasks, *keys).groupBy(*keys)


def _reshard_groups(
    shard_groups: GroupedData, fan_out: int, n_shards: int
) -> DataFrame:
    return shard_groups.applyInArrow(
        lambda rows: _aggregate_and_reshard(fan_out, n_shards, rows), _NGRAMS_SCHEMA
    )


def _count_words(blocks: DataFrame) -> int:
    return (
        blocks.agg(F.expr("sum(aggregate(sizes, 0L, (a, b) -> a + b))")).first()[0] or 0
    )
