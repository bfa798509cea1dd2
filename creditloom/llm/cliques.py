"""Find cliques of near-duplicates without pairwise comparison.

Jaccard distance obeys the triangle inequality, so all sets within half the allowed distance of a
centre are similar to each other, and their links can be counted with a sum. The choice of centre
only affects how many sets are resolved this way; it never produces false positives.
"""

from functools import reduce
from itertools import combinations, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.linking import assign_block
from creditloom.llm.relations import lookup_join

_SAMPLE_COLUMNS = ("first", "second", "third")
# Prevents rounding error from including a set that lies just outside the radius.
_ROUNDING_TOLERANCE = 1e-9


def _estimate_centres(members: DataFrame) -> DataFrame:
    """Return each bucket's centre, once per block: shingles in at least two of three sampled sets.

    Edits rarely coincide, so this majority vote approximates the near-duplicates' original text.
    """
    samples = (
        F.min_by("shingles", F.xxhash64("id", F.lit(name))).alias(name)
        for name in _SAMPLE_COLUMNS
    )
    majority = reduce(
        F.array_union, starmap(F.array_intersect, combinations(_SAMPLE_COLUMNS, 2))
    )
    centres = (
        members.groupBy("bucket", "n_blocks")
        .agg(*samples)
        .withColumn("centre", majority)
    )
    return centres.selectExpr(
        "bucket", "centre", "explode(sequence(0, n_blocks - 1)) AS block"
    )


def find_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Return (id, copies, clique) for sets near their bucket's centre. The clique id is the bucket.

    `members` has one row per set: `id`, `copies`, `shingles`, `bucket` and the bucket's `n_blocks`.
    A centre is as large as a set, so it is shuffle-joined to its own blocks and never broadcast.
    """
    salted_df = members.withColumn("block", assign_block("n_blocks"))
    joined_df = salted_df.join(
        _estimate_centres(members).hint("shuffle_hash"), ["bucket", "block"]
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    similarity = intersection_size / (
        F.size("shingles") + F.size("centre") - intersection_size
    )
    within_radius_df = joined_df.filter(
        similarity >= (1 + threshold) / 2 + _ROUNDING_TOLERANCE
    )
    return within_radius_df.selectExpr("id", "copies", "bucket AS clique")


def count_clique_links(cliques: DataFrame, max_cliques: int) -> DataFrame:
    """Return each set's `id`, `n_links` within its clique and the clique's minimum id as `root`."""
    totals_df = cliques.groupBy("clique").agg(
        F.sum("copies").alias("n"), F.min("id").alias("root")
    )
    joined_df = lookup_join(cliques, totals_df, "clique", max_cliques, spread_by="id")
    return joined_df.selectExpr("id", "n - copies AS n_links", "root")
