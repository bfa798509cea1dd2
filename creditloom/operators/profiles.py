"""Aggregate account or enquiry records to one row per applicant.

Uses a single aggregation with small, mergeable state. Partial aggregation runs before the only
shuffle, so even an applicant with a third of all records shuffles just one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import CALENDAR_PARTS
from creditloom.kinds import ACCOUNTS, ENDPOINTS, HistoryKind
from creditloom.operators.row_features import account_measures
from creditloom.operators.type_sets import NameSet, TypeEncoder

TYPE_SET_COLUMN = "types_held"
_PREFIX_TO_AGGREGATE = {"first": "min", "last": "max"}


@dataclass(frozen=True)
class RecordAggregator:
    """Aggregates cleaned records of one kind, grouped by `keys`."""

    kind: HistoryKind
    keys: Sequence[str]
    types: NameSet | TypeEncoder

    def totals(self, records_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute the counts, sums, min/max values and type sets that the statistics derive from."""
        indexed_df = self.types.locate(records_df)
        measures_df = (
            indexed_df.withColumns(account_measures())
            if self.kind is ACCOUNTS
            else indexed_df
        )
        aggs = [
            F.expr(f"{agg_func}({name}) AS {name}_{agg_func}")
            for name, agg_func in self._totals()
        ]
        type_set = self.types.collect().alias(TYPE_SET_COLUMN)
        return (
            measures_df.filter("uid IS NOT NULL")
            .groupBy(*self.keys)
            .agg(*aggs, type_set, *extra_aggs)
        )

    def merge_totals(self, totals_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge partial `totals` per key, as if their records had been aggregated together."""
        if not isinstance(self.types, NameSet):
            raise TypeError(
                "only type names keep their meaning from one batch to the next"
            )
        merge_aggs = [
            F.expr(
                f"{'sum' if agg_func == 'count' else agg_func}({name}_{agg_func}) AS {name}_{agg_func}"
            )
            for name, agg_func in self._totals()
        ]
        type_set = F.array_distinct(F.flatten(F.collect_list(TYPE_SET_COLUMN))).alias(
            TYPE_SET_COLUMN
        )
        return totals_df.groupBy(*self.keys).agg(*merge_aggs, type_set, *extra_aggs)

    def statistics(self, totals_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return the keys and this kind's statistics, derived from the output of `totals`."""
        templates = {
            "sum": "coalesce({0}_sum, 0)",
            "mean": "try_divide({0}_sum, {0}_count)",
        }
        stat_cols = [
            F.expr(
                f"{templates.get(stat, '{0}_{1}').format(name, stat)} AS {name}_{stat}"
            )
            for name, stats in self.kind.statistics.items()
            for stat in stats
        ]
        nunique = (
            self.types.size(F.col(TYPE_SET_COLUMN))
            .cast("long")
            .alias(self.kind.nunique_column)
        )
        return totals_df.select(*self.keys, *stat_cols, nunique, *extra_cols)

    def profile(self, records_df: DataFrame) -> DataFrame:
        """Compute statistics, first/last calendar parts and, given an encoder, in-vocabulary types.

        First and last are determined by `row_id` (source order), not by date.
        """
        totals_df = self.totals(records_df, *self._end_dates())
        if isinstance(self.types, NameSet):
            return self.finish_profile(totals_df)
        vocabulary_types = self.types.kept_among(F.col(TYPE_SET_COLUMN))
        return self.finish_profile(
            totals_df, vocabulary_types.alias(self.kind.types_column)
        )

    def finish_profile(self, totals_df: DataFrame, *extra_cols: Column) -> DataFrame:
        return self.statistics(totals_df, *self._calendar_ends(), *extra_cols)

    def mergeable_profile(self, records_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for `finish_profile`, plus each endpoint date's `row_id`."""
        row_id_aggs = (
            F.expr(f"{agg_func}({order_expr}) AS {name}_row")
            for name, _, agg_func, order_expr in self._ends()
        )
        return self.totals(records_df, *self._end_dates(), *row_id_aggs)

    def merge_profiles(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates from `mergeable_profile` into one row per key."""
        endpoint_aggs = [
            F.expr(agg_expr)
            for name, _, agg_func, _ in self._ends()
            for agg_expr in (
                f"{agg_func}_by({name}, {name}_row) AS {name}",
                f"{agg_func}({name}_row) AS {name}_row",
            )
        ]
        return self.merge_totals(partials_df, *endpoint_aggs).select(
            *partials_df.columns
        )

    def _totals(self) -> list[tuple[str, str]]:
        required_aggs = [
            (name, agg_func)
            for name, stats in self.kind.statistics.items()
            for stat in stats
            for agg_func in (("sum", "count") if stat == "mean" else (stat,))
        ]
        return list(dict.fromkeys(required_aggs))

    def _ends(self) -> list[tuple[str, str, str, str]]:
        """Return (alias, date column, aggregate function, ordering expression) per endpoint date.

        Each date column has two entries per endpoint: the date of the first or last record, and
        the first or last non-null date.
        """
        return [
            (f"{date_col}_{endpoint}{suffix}", date_col, agg_func, order_expr)
            for date_col in self.kind.dates.values()
            for endpoint, agg_func in _PREFIX_TO_AGGREGATE.items()
            for suffix, order_expr in (
                ("", "row_id"),
                ("_known", f"IF({date_col} IS NULL, NULL, row_id)"),
            )
        ]

    def _end_dates(self) -> list[Column]:
        return [
            F.expr(f"{agg_func}_by({date_col}, {order_expr}) AS {name}")
            for name, date_col, agg_func, order_expr in self._ends()
        ]

    def _calendar_ends(self) -> list[Column]:
        """Derive calendar parts from the endpoint dates, once per applicant rather than per record.

        Null dates are skipped, except for `is_weekday`, which is 0 for a null date.
        """
        columns = []
        for prefix, date_col in self.kind.dates.items():
            for name, template in CALENDAR_PARTS.items():
                for endpoint in ENDPOINTS:
                    source_col = (
                        f"{date_col}_{endpoint}"
                        if name == "is_weekday"
                        else f"{date_col}_{endpoint}_known"
                    )
                    columns.append(
                        F.expr(
                            f"{template.format(source_col)} AS {prefix}_{name}_{endpoint}"
                        )
                    )
        return columns
