"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget. Its documents are put in a deterministic random order and repeated
for as many full epochs as the budget allows, then a partial epoch fills the remainder exactly.
Documents are range-partitioned by the random key, so the cumulative sum over a source of any size
is distributed across many tasks. Texts are never sorted. Only DataFrame functions are used.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import seeded_hash
from creditloom.llm.columns import first_words, word_count
from creditloom.llm.relations import (
    lookup_join,
    with_prefix_sums,
    get_shuffle_partitions,
    sum_preceding,
)
from creditloom.settings import SEED
from creditloom.sources.scratch import store

_ROWS_PER_RANGE = 100_000
_RANGES_PER_TASK = 4

# Adds the column `weight` to a table with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""
    _require_non_negative([*weights.values(), default])
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights by cycling through `pattern`, with sources in code-point order, nulls last."""
    _require_non_negative(pattern)

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [F.asc_nulls_last("source")]
        ranked = with_prefix_sums(sources.withColumn("n", F.lit(1)), order, ["n"])
        pattern_idx = (F.col("n_before") % len(pattern)).cast("int")
        weight = F.lit(list(map(float, pattern)))[pattern_idx]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _require_non_negative(numbers: Sequence[float]) -> None:
    if not numbers or min(numbers) < 0:
        raise ValueError(f"expected numbers of 0 or more, got {numbers}")


def _random_sort_key(seed: int) -> Column:
    """Return a seeded random key in [0, 2 ** 63) that orders documents within a source."""
    return F.shiftrightunsigned(seeded_hash(seed, "mixing", "doc_id", "text"), 1).alias(
        "key"
    )


def _with_targets(weighted: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add `target`: allocate `total` by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in order of cap / weight. Assuming that the first k are
    saturated and the others share the remainder never overestimates the words per unit of weight,
    and is exact for some k. The maximum level is therefore where iterative redistribution converges.
    """
    with_caps = weighted.withColumn("most", F.col("source_size") * float(max_epochs))
    active_sources = with_caps.filter("weight > 0").withColumn(
        "full_at", F.expr("most / weight")
    )
    prefix_sums = with_prefix_sums(
        active_sources, ["full_at", "source"], ["most", "weight"]
    )
    total_weight = active_sources.agg(F.sum("weight")).first()[0] or 0.0
    level = F.try_divide(
        total - F.col("most_before"), total_weight - F.col("weight_before")
    )
    max_level = prefix_sums.agg(F.max(level)).first()[0] or 0.0
    return with_caps.withColumn(
        "target", F.least("most", F.col("weight") * max_level)
    ).drop("most")


@dataclass(frozen=True)
class MixPlan:
    """Per-document word allocations for a mix. See `plan_mix`."""

    docs: DataFrame
    # Per source: source_size, weight, target, full `epochs`, and the remainder in words (`rest`).
    sources: DataFrame
    n_sources: int
    # Per document: its source's columns, `key`, `size`, and its word count in the partial epoch.
    placed: DataFrame
    seed: int

    @property
    def shares(self) -> DataFrame:
        """One row per input row: doc_id, size, source_size, target, taken and source.

        `taken` is the number of words selected across all epochs.
        """
        taken = F.expr("epochs * size + partial AS taken")
        return self.placed.select(
            "doc_id", "size", "source_size", "target", taken, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all columns, once per epoch that includes it.

        The last copy of the document that exhausts a source's budget is truncated to fit.
        Documents without words are dropped. Each source's plan reduces to a cutoff key, so
        documents can be selected map-side.
        """
        by_key = self.placed.filter("partial > 0").groupBy("source", "range_no", "key")
        cutoffs = (
            by_key.agg(F.sum("partial").alias("n_words"), F.max("size").alias("size"))
            .groupBy("source")
            .agg(F.max(F.struct("key", "n_words", "size")).alias("cut"))
        )
        epochs = self.sources.select("source", "epochs")
        plans = store(
            lookup_join(epochs, cutoffs, "source", self.n_sources, spread_by="source")
        )

        nonempty_docs = self.docs.filter(F.col("text").rlike(r"\S"))
        rows = nonempty_docs.select(
            "source", _random_sort_key(self.seed), F.struct("*").alias("row")
        )
        with_plans = lookup_join(rows, plans, "source", self.n_sources, spread_by="key")
        n_copies = F.expr("int(epochs) + IF(key < cut.key, 1, 0)")
        full_docs = with_plans.select(
            "row", F.explode(F.array_repeat(F.lit(0), n_copies))
        )

        # Duplicate rows share a key, so the cutoff may fall within any of them.
        words_left = F.explode(F.expr("sequence(cut.n_words, 1, -cut.size)")).alias(
            "words_left"
        )
        cutoff_docs = (
            with_plans.filter("key = cut.key")
            .dropDuplicates(["source"])
            .select("row", words_left)
        )
        text = first_words(F.col("row.text"), F.col("words_left"))
        truncated_docs = cutoff_docs.select(
            F.col("row").withField("text", text).alias("row")
        )
        return full_docs.select("row.*").union(truncated_docs.select("row.*"))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = SEED,
) -> MixPlan:
    """Allocate `total_share` of all words among the sources of (doc_id, text, source) by weight.

    Each source is capped at `max_epochs` times its size, and the shortfall is redistributed to the
    others where possible. A source contributes exactly its target, rounded to whole words,
    regardless of partitioning.

    A null text has size 0, and null is treated as a separate source. Duplicate rows and rows with a
    null id each count as a document. Other columns are ignored, regardless of their names.
    """
    _require_non_negative([total_share, max_epochs])
    size = word_count("text").alias("size")
    doc_sizes = store(docs.select("doc_id", "source", size, _random_sort_key(seed)))
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = store(weighting(source_sizes))
    n_sources, n_words = weighted.agg(F.count("*"), F.sum("source_size")).first()

    sources = _with_targets(
        weighted, total_share * (n_words or 0), max_epochs
    ).withColumns(
        {
            "epochs": F.expr("bigint(rint(target)) DIV greatest(source_size, 1)"),
            "rest": F.expr("bigint(rint(target)) % greatest(source_size, 1)"),
        }
    )

    n_ranges = max(
        math.ceil(doc_sizes.count() / _ROWS_PER_RANGE),
        _RANGES_PER_TASK * get_shuffle_partitions(docs),
    )
    # A struct join key is null-safe for the source, so the join and the window share a shuffle.
    range_no = F.expr(f"key DIV {2**63 // n_ranges + 1} AS range_no")
    with_ranges = doc_sizes.select(
        "doc_id", "size", "key", F.struct("source", range_no).alias("range")
    )
    totals = (
        with_ranges.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .select("*", "range.*")
    )
    offsets = totals.withColumn(
        "offset", sum_preceding("size", ["source"], ["range_no"])
    ).drop("size")
    ranges = lookup_join(offsets, sources, "source", n_sources, spread_by="range_no")

    words_before = F.col("offset") + sum_preceding("size", ["range"], ["key", "doc_id"])
    partial_epoch_words = F.greatest(
        F.least(F.col("rest") - words_before, "size"), F.lit(0)
    )
    allocations = with_ranges.join(ranges, "range").withColumn(
        "partial", partial_epoch_words
    )
    return MixPlan(docs, sources, n_sources, allocations, seed)
