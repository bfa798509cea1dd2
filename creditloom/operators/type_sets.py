"""Strategies for aggregating an applicant's distinct types and encoding them with a vocabulary."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import constant_array
from creditloom.kinds import HistoryKind
from creditloom.operators.encoding import TypeCensus, Vocabulary, build_vocabulary_table
from creditloom.settings import TRAIN
from creditloom.sources.scratch import materialize
from creditloom.sources.small import broadcast_if_small, create_small_table

_BITS_PER_LONG = 64
_VOCABULARY_SCHEMA = "place int, type_name string"


@dataclass(frozen=True)
class NameSet:
    """A type set stored as an array of names. Needs no list of types up front, so suits streaming."""

    kind: HistoryKind

    def locate(self, records: DataFrame) -> DataFrame:
        return records

    def collect(self) -> Column:
        return F.collect_set(self.kind.type_column)

    def size(self, type_set: Column) -> Column:
        return F.size(type_set)


@dataclass(frozen=True)
class BitmaskTypeSet:
    """A type set stored as one bit per type, for the common low-cardinality case.

    A fixed-width buffer keeps the whole aggregation in Spark's code-generated hash aggregate, which
    runs about twice as fast as the sort-based one that `collect_set` falls back to.
    """

    kind: HistoryKind
    known: list[str]
    kept: list[str]

    @property
    def n_kept(self) -> int:
        return len(self.kept)

    def locate(self, records: DataFrame) -> DataFrame:
        """Add `place`, the vocabulary index of the record's type, or null if out of vocabulary."""
        return records.withColumn(
            "place", F.nullif(self._place_in(self.kept), F.lit(-1))
        )

    def collect(self) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), self._place_in(self.known)
        )
        return F.bit_or(F.coalesce(bit, F.lit(0)))

    def size(self, type_set: Column) -> Column:
        return F.bit_count(type_set)

    def kept_among(self, type_set: Column) -> Column:
        """Return the ordered (place, type_name) entries for the set's in-vocabulary types."""
        index_by_name = {name: index for index, name in enumerate(self.kept)}
        entries = [
            {"place": index_by_name.get(name), "type_name": name} for name in self.known
        ]
        known_types = constant_array(entries, f"struct<{_VOCABULARY_SCHEMA}>")
        return F.filter(
            known_types,
            lambda entry, bit: entry["place"].isNotNull()
            & (F.getbit(type_set, bit) == 1),
        )

    def _place_in(self, names: list[str]) -> Column:
        position = F.array_position(
            constant_array(names, "string"), F.col(self.kind.type_column)
        )
        return (position - 1).cast("int")


@dataclass(frozen=True)
class JoinedTypeSet:
    """A type set encoded by joining to a vocabulary table. Supports any number of types."""

    kind: HistoryKind
    table: DataFrame

    @cached_property
    def n_kept(self) -> int:
        return self.table.count()

    @cached_property
    def kept(self) -> list[str]:
        """The type names, collected to the driver. Only needed for a model's feature list."""
        return [
            name
            for _, name in sorted(self.table.select("place", "type_name").collect())
        ]

    def locate(self, records: DataFrame) -> DataFrame:
        lookup = self.table.withColumnRenamed("type_name", self.kind.type_column)
        return records.join(broadcast_if_small(lookup), self.kind.type_column, "left")

    def collect(self) -> Column:
        name = F.col(self.kind.type_column)
        return F.collect_set(
            F.when(name.isNotNull(), F.struct("place", name.alias("type_name")))
        )

    def size(self, type_set: Column) -> Column:
        return F.size(type_set)

    def kept_among(self, type_set: Column) -> Column:
        return F.sort_array(
            F.filter(type_set, lambda entry: entry["place"].isNotNull())
        )


TypeEncoder = BitmaskTypeSet | JoinedTypeSet
Encoders = Mapping[HistoryKind, TypeEncoder]


def _fits_in_bitmask(type_stats: TypeCensus, kind: HistoryKind) -> bool:
    return type_stats.is_complete and len(type_stats.types(kind)) <= _BITS_PER_LONG


def choose_type_set(
    type_stats: TypeCensus, kind: HistoryKind
) -> BitmaskTypeSet | NameSet:
    """Choose the faster representation for counting distinct types without encoding them."""
    return (
        BitmaskTypeSet(kind, type_stats.types(kind), [])
        if _fits_in_bitmask(type_stats, kind)
        else NameSet(kind)
    )


def fit_encoders(
    cleaned: Mapping[HistoryKind, DataFrame], type_stats: TypeCensus
) -> Encoders:
    """Fit encoders on the train split. `type_stats` must describe the records in `cleaned`."""
    return {
        kind: (
            BitmaskTypeSet(
                kind, type_stats.types(kind), type_stats.types(kind, TRAIN)[1:]
            )
            if _fits_in_bitmask(type_stats, kind)
            else JoinedTypeSet(
                kind, materialize(build_vocabulary_table(records, kind, TRAIN))
            )
        )
        for kind, records in cleaned.items()
    }


def build_encoders_from_vocabulary(
    cleaned: Mapping[HistoryKind, DataFrame], vocabulary: Vocabulary
) -> Encoders:
    """Build encoders from a vocabulary that was fitted on other records."""
    type_stats = TypeCensus.take(cleaned)
    return {
        kind: (
            BitmaskTypeSet(kind, type_stats.types(kind), vocabulary.kept[kind.name])
            if _fits_in_bitmask(type_stats, kind)
            else JoinedTypeSet(
                kind,
                create_small_table(
                    records.sparkSession,
                    enumerate(vocabulary.kept[kind.name]),
                    _VOCABULARY_SCHEMA,
                ),
            )
        )
        for kind, records in cleaned.items()
    }


def with_indicator_text(records: DataFrame, encoder: TypeEncoder) -> DataFrame:
    """Add `indicators`, a one-hot string with one '0' or '1' per vocabulary type."""
    one_hot_prefix = F.lpad(F.lit("1"), F.coalesce(F.col("place") + 1, F.lit(0)), "0")
    indicators = F.rpad(one_hot_prefix, encoder.n_kept, "0")
    return encoder.locate(records).withColumn("indicators", indicators)
