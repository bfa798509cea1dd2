"""Join account profiles, enquiry profiles and flags into an applicant table with feature vectors.

Features are stored in one `array<double>` column and named by `Vocabulary.feature_names`. Indicator
names come from the data and may differ only by case, which Spark column names cannot. The vector
also keeps the generated code for joins and scans small. With one column per feature, the JVM can
spend longer compiling that code than running it.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import constant_array
from creditloom.kinds import (
    ACCOUNTS,
    DATE_EXTREMES,
    ENQUIRIES,
    KINDS,
    NUMERIC_FEATURES,
    HistoryKind,
)
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.profiles import RecordAggregator
from creditloom.operators.type_sets import Encoders, NameSet

APPLICANT_KEY = ["split", "uid"]
DESCRIPTIVE_COLUMNS = [*DATE_EXTREMES, "name_contract_type"]
# SQL expressions for each kind's numeric feature array in the `build_packed_applicants` output.
_NUMERIC_ARRAY_EXPRS = [
    f"coalesce({k.name}, array_repeat(double(NULL), {len(k.numeric_features)}))"
    for k in KINDS
]


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows whose `target` is 0 or 1."""
    return df.filter(F.col("target").isin(0, 1))


def build_source_profiles(
    histories: Mapping[HistoryKind, DataFrame], encoders: Encoders
) -> dict[HistoryKind, DataFrame]:
    """Build the account and enquiry profiles of every applicant who has such records."""
    return {
        kind: RecordAggregator(kind, APPLICANT_KEY, encoders[kind]).profile(df)
        for kind, df in histories.items()
    }


def join_sources(
    profiles: Mapping[HistoryKind, DataFrame], flags: DataFrame
) -> DataFrame:
    """Full outer join the sources into one row per applicant, with nulls for missing sources.

    The joins are one-to-one and cannot be skewed. The wide account profile is joined last, so it is
    never reshuffled after aggregation.
    """
    target = "target" if "target" in flags.columns else "int(NULL) AS target"
    labels = flags.selectExpr(*APPLICANT_KEY, "name_contract_type", target)
    return profiles[ACCOUNTS].join(
        profiles[ENQUIRIES].join(labels, APPLICANT_KEY, "full"), APPLICANT_KEY, "full"
    )


def _as_doubles(names: Sequence[str]) -> str:
    return f"transform(array({', '.join(names)}), x -> double(x))"


def build_numeric_applicants(
    histories: Mapping[HistoryKind, DataFrame], flags: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return each applicant's `target` and a `features` vector of the named numeric features.

    No vocabulary is needed, and Spark prunes the aggregates that these features do not use.
    """
    profiles = build_source_profiles(histories, {kind: NameSet(kind) for kind in KINDS})
    names_by_kind = {
        kind: [name for name in names if name in kind.numeric_features]
        for kind in KINDS
    }
    packed = {
        k: profiles[k].selectExpr(
            *APPLICANT_KEY, f"{_as_doubles(names_by_kind[k])} AS {k.name}"
        )
        for k in KINDS
    }
    exprs = {
        name: f"{k.name}[{idx}]"
        for k in KINDS
        for idx, name in enumerate(names_by_kind[k])
    }
    features = f"array({', '.join(exprs[name] for name in names)}) AS features"
    return join_sources(packed, flags).selectExpr("target", features)


def build_packed_applicants(
    profiles: Mapping[HistoryKind, DataFrame], flags: DataFrame
) -> DataFrame:
    """Build one row per applicant, with arrays of numeric features and type indices for each kind.

    Indicators are stored sparsely, so row size does not depend on vocabulary size.
    """
    packed = {
        kind: profiles[kind].selectExpr(
            *APPLICANT_KEY,
            *kind.date_extremes,
            f"{_as_doubles(kind.numeric_features)} AS {kind.name}",
            f"{kind.types_column}.place AS {kind.types_column}",
        )
        for kind in KINDS
    }
    return join_sources(packed, flags)


def with_feature_vectors(packed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Convert packed applicants to key, descriptive columns, `target` and unimputed `features`."""
    indicators = [
        f"transform(array_repeat(0, {len(vocabulary.kept[kind.name])}), "
        f"(_, place) -> double(array_contains({kind.types_column}, place)))"
        for kind in KINDS
    ]
    features = f"concat({', '.join(_NUMERIC_ARRAY_EXPRS + indicators)}) AS features"
    return packed.selectExpr(*APPLICANT_KEY, *DESCRIPTIVE_COLUMNS, "target", features)


def with_numeric_vectors(packed: DataFrame) -> DataFrame:
    """Convert packed applicants to key and numeric `features`, excluding the indicators."""
    return packed.selectExpr(
        *APPLICANT_KEY, f"concat({', '.join(_NUMERIC_ARRAY_EXPRS)}) AS features"
    )


def with_compact_vectors(packed: DataFrame) -> DataFrame:
    """Convert packed applicants to key, `target` and a `features` struct for `unpack_vectors`."""
    fields = [name for kind in KINDS for name in (kind.name, kind.types_column)]
    return packed.select(
        *APPLICANT_KEY, "target", F.struct("split", *fields).alias("features")
    )


def unpack_vectors(
    vocabulary: Vocabulary,
    fill_values: Mapping[str, Sequence[float | None]],
    compact: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack compact vectors to a dense matrix, imputed per split, and a mask of remaining nulls."""
    splits = compact.field("split").dictionary_encode()
    fills = np.array(
        [fill_values[split] for split in splits.dictionary.to_pylist()], object
    )
    split_indices = splits.indices.to_numpy()
    matrix = fills.astype(float)[split_indices]
    is_null = np.equal(fills, None)[split_indices]
    start = 0
    for kind in KINDS:
        numeric_arrays = compact.field(kind.name)
        width = len(kind.numeric_features)
        block = np.flatnonzero(numeric_arrays.is_valid()), slice(start, start + width)
        values = numeric_arrays.flatten()
        is_missing = np.asarray(values.is_null()).reshape(-1, width)
        matrix[block] = np.where(
            is_missing, matrix[block], np.asarray(values).reshape(-1, width)
        )
        is_null[block] &= is_missing
        start += width
    for kind in KINDS:
        type_indices = compact.field(kind.types_column)
        width = len(vocabulary.kept[kind.name])
        block = np.flatnonzero(type_indices.is_valid()), slice(start, start + width)
        matrix[block], is_null[block] = 0, False
        row_indices = np.repeat(
            np.arange(len(type_indices)), type_indices.value_lengths().fill_null(0)
        )
        matrix[row_indices, start + type_indices.flatten().to_numpy()] = 1
        start += width
    return matrix, is_null


def with_type_lists(
    profiles: DataFrame, kinds: Sequence[HistoryKind] = KINDS
) -> DataFrame:
    """Format `credit_types` and `enquiry_types` as '|'-delimited lists of in-vocabulary types."""
    columns = [kind.types_column for kind in kinds]
    return profiles.withColumns(
        {name: F.array_join(f"{name}.type_name", "|") for name in columns}
    )


def with_packed_calendars(profiles: DataFrame, kind: HistoryKind) -> DataFrame:
    """Join the first and last date parts into one '|'-delimited string, leaving nulls empty."""
    parts = kind.calendar_features
    name = f"{kind.record_name}_calendar"
    packed = F.array_join(F.array(*parts).cast("array<string>"), "|", "")
    return (
        profiles.withColumn(parts[0], packed)
        .withColumnRenamed(parts[0], name)
        .drop(*parts[1:])
    )


def expand_features(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Expand `features` into one column per numeric feature and one type list per kind."""
    columns = [
        F.expr(f"features[{idx}] AS {name}")
        for idx, name in enumerate(NUMERIC_FEATURES)
    ]
    start = len(NUMERIC_FEATURES) + 1
    for kind in KINDS:
        length = len(vocabulary.kept[kind.name])
        type_list = vocabulary.types_text(kind, F.slice("features", start, length))
        columns.append(type_list.alias(kind.types_column))
        start += length
    return df.select(*APPLICANT_KEY, *columns, *DESCRIPTIVE_COLUMNS, "target")


def features_to_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `features` with named columns, suffixing case-insensitive duplicates with _2, _3, ...

    Each column stores its original name in the `feature` metadata key, which Parquet preserves.
    """
    columns, name_counts = [], Counter()
    for idx, name in enumerate(names):
        name_counts[casefolded := name.upper().lower()] += 1
        column = (
            f"{name}_{name_counts[casefolded]}" if name_counts[casefolded] > 1 else name
        )
        columns.append(
            F.expr(f"features[{idx}]").alias(column, metadata={"feature": name})
        )
    return df.select("*", *columns).drop("features")


def assemble_features(wide_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Invert `features_to_columns`, returning a DataFrame with `features` and the original names."""
    names = {
        field.name: field.metadata["feature"]
        for field in wide_df.schema
        if "feature" in field.metadata
    }
    quoted = ("`" + column.replace("`", "``") + "`" for column in names)
    other_columns = [column for column in wide_df.columns if column not in names]
    return wide_df.select(*other_columns, F.array(*quoted).alias("features")), list(
        names.values()
    )


def explode_imputed_features(
    imputed_df: DataFrame, names: Sequence[str], *keep_columns: str
) -> DataFrame:
    """Explode to one row per feature, with its `value` and a `was_missing` flag from `gaps`."""
    exploded = explode_features(imputed_df, *keep_columns, "gaps")
    exploded = exploded.withColumn("was_missing", F.expr("gaps[feature_no]"))
    return with_feature_names(exploded.drop("gaps"), names)


def with_missing_flags(unimputed_df: DataFrame) -> DataFrame:
    return unimputed_df.withColumn(
        "gaps", F.transform("features", lambda value: value.isNull())
    )


def select_features(
    df: DataFrame, names: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    """Project `features`, whose elements are named by `names`, onto `selected`, in that order."""
    indices = constant_array(map(names.index, selected), "int")
    # Referencing the column inside the lambda would inline it and rebuild the vector per element.
    projected = F.transform(
        F.array("features"), lambda vec: F.transform(indices, lambda i: vec[i])
    )
    return df.withColumn("features", projected[0])


def explode_features(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `features` into rows of `keep_columns`, a zero-based `feature_no` and `value`."""
    # The outer variant stops Spark from adding a non-empty filter, which would build every
    # vector two more times. Vectors are never empty.
    return df.select(
        *keep_columns, F.posexplode_outer("features").alias("feature_no", "value")
    )


def with_feature_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the `feature_no` column with `feature`, the name at that index."""
    name = constant_array(names, "string")[F.col("feature_no")]
    return df.withColumn("feature_no", name).withColumnRenamed("feature_no", "feature")
