"""Encode credit and enquiry types as 0/1 indicators that are consistent across splits."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import constant_array
from creditloom.kinds import KINDS, NUMERIC_FEATURES, HistoryKind
from creditloom.operators.cleaning import is_rejected
from creditloom.operators.ordering import with_row_number
from creditloom.sources.scratch import materialize
from creditloom.sources.tables import union_by_name

# Maximum number of types collected to the driver. Larger vocabularies are stored as a table.
MAX_LISTED_TYPES = 256


def indicator_pattern(kind: HistoryKind) -> str:
    """Return the name template for features flagging that an applicant has a record of a type."""
    return f"{kind.indicator_prefix}_%s_max"


@dataclass(frozen=True)
class Vocabulary:
    """The types encoded as indicators, by kind name. The first in code-point order is dropped.

    The dropped type is the reference category, encoded as all zeros like null and unknown types.
    """

    kept: dict[str, list[str]]

    def indicator_names(self, kind: HistoryKind) -> list[str]:
        return [
            indicator_pattern(kind) % type_name for type_name in self.kept[kind.name]
        ]

    @property
    def feature_names(self) -> list[str]:
        """All model feature names, in feature vector order."""
        return NUMERIC_FEATURES + [
            name for kind in KINDS for name in self.indicator_names(kind)
        ]

    def types_text(self, kind: HistoryKind, indicators: Column) -> Column:
        """Decode an indicator array into a '|'-delimited string of the types set to 1."""
        type_names = constant_array(self.kept[kind.name], "string")
        present_types = F.zip_with(
            type_names, indicators, lambda name, indicator: F.when(indicator == 1, name)
        )
        return F.array_join(present_types, "|")


def collect_typed_records(histories: Mapping[HistoryKind, DataFrame]) -> DataFrame:
    """Union records with a non-null type, with `kind`, `type_name` and indicator name `pattern`."""
    return union_by_name(
        df.filter(f"{kind.type_column} IS NOT NULL").selectExpr(
            "split",
            f"'{kind.name}' AS kind",
            f"{kind.type_column} AS type_name",
            f"'{indicator_pattern(kind)}' AS pattern",
            "row_id",
        )
        for kind, df in histories.items()
    )


@dataclass(frozen=True)
class TypeCensus:
    """The distinct types per split, up to a limit. Only affects how type sets are represented."""

    # Maps (split, kind name, type) to its minimum and maximum row_id.
    witnesses: dict[tuple[str, str, str], tuple[int, int]]
    is_complete: bool

    @classmethod
    def take(
        cls,
        histories: Mapping[HistoryKind, DataFrame],
        max_types: int = MAX_LISTED_TYPES,
    ) -> "TypeCensus":
        """Collect the distinct types, marking the result incomplete if they exceed `max_types`."""
        by_type = collect_typed_records(histories).groupBy("split", "kind", "type_name")
        type_rows = (
            by_type.agg(F.min("row_id"), F.max("row_id")).limit(max_types + 1).collect()
        )
        return cls(
            {row[:3]: row[3:] for row in type_rows},
            is_complete=len(type_rows) <= max_types,
        )

    @classmethod
    def of_readable(
        cls, raw_histories: Mapping[HistoryKind, DataFrame]
    ) -> "TypeCensus":
        """Collect the types of raw records that pass cleaning, without validating every record.

        One valid record confirms a type, so only the first and last record of each type are
        validated. The remaining records of a type are checked only if both are rejected.
        """

        def collect_valid_types(
            predicate: Callable[[HistoryKind], Column],
        ) -> "TypeCensus":
            return cls.take(
                {
                    k: df.filter(predicate(k) & ~is_rejected(k))
                    for k, df in raw_histories.items()
                }
            )

        candidates = cls.take(raw_histories)
        if not candidates.is_complete:
            return candidates
        row_ids = ", ".join(
            str(row_id) for pair in candidates.witnesses.values() for row_id in pair
        )
        confirmed = collect_valid_types(
            lambda kind: F.expr(f"row_id IN ({row_ids or 'NULL'})")
        ).witnesses
        if unconfirmed := {
            type_name
            for *_, type_name in candidates.witnesses.keys() - confirmed.keys()
        }:
            confirmed |= collect_valid_types(
                lambda kind: F.col(kind.type_column).isin(unconfirmed)
            ).witnesses
        return cls(confirmed, is_complete=True)

    def types(self, kind: HistoryKind, split: str | None = None) -> list[str]:
        """Return the collected types for one split, or for all splits, in code-point order."""
        return sorted(
            {
                type_name
                for split_name, kind_name, type_name in self.witnesses
                if kind_name == kind.name and split in (None, split_name)
            }
        )


def build_vocabulary_table(
    cleaned_df: DataFrame, kind: HistoryKind, split: str
) -> DataFrame:
    """Build a split's vocabulary as (place, type_name) rows, where `place` is a 0-based index."""
    split_df = collect_typed_records({kind: cleaned_df}).filter(F.col("split") == split)
    types_df = materialize(split_df.select("kind", "type_name").distinct())
    ranked_df = with_row_number(types_df, ["kind"], ["type_name"])
    return ranked_df.filter("place > 1").selectExpr("place - 2 AS place", "type_name")


def describe_vocabulary(histories: Mapping[HistoryKind, DataFrame]) -> DataFrame:
    """Return each type with its vocabulary index, record count and feature name, if any."""
    counts_df = materialize(
        collect_typed_records(histories).groupBy("kind", "type_name", "pattern").count()
    )
    return with_row_number(counts_df, ["kind"], ["type_name"]).selectExpr(
        "kind",
        "type_name",
        "place - 1 AS sort_no",
        "count AS n_records",
        "IF(place > 1, printf(pattern, type_name), NULL) AS feature",
    )
