"""The two kinds of credit history, and the applicant-level features derived from each."""

from dataclasses import dataclass

from creditloom.functions.dates import CALENDAR_PARTS

ENDPOINTS = ("first", "last")


@dataclass(frozen=True, eq=False)
class HistoryKind:
    """Configuration for aggregating one kind of credit history record per applicant."""

    name: str
    record_name: str
    type_column: str
    indicator_prefix: str
    # Maps each calendar feature prefix to its date column. The first entry is the event date.
    dates: dict[str, str]
    # Aggregations to compute per column. Each produces a column `<column>_<statistic>`.
    statistics: dict[str, tuple[str, ...]]

    @property
    def event_date(self) -> str:
        return next(iter(self.dates.values()))

    @property
    def nunique_column(self) -> str:
        return f"{self.type_column}_nunique"

    @property
    def types_column(self) -> str:
        return f"{self.type_column}s"

    @property
    def calendar_features(self) -> list[str]:
        parts = [f"{prefix}_{part}" for prefix in self.dates for part in CALENDAR_PARTS]
        return [f"{part}_{endpoint}" for part in parts for endpoint in ENDPOINTS]

    @property
    def date_extremes(self) -> list[str]:
        """Min and max date columns of the profile, which are excluded from model inputs."""
        return [
            f"{col}_{stat}"
            for col in self.dates.values()
            for stat in self.statistics[col]
        ]

    @property
    def numeric_features(self) -> list[str]:
        """Profile columns used as model inputs, excluding the type indicators."""
        agg_cols = [
            f"{col}_{stat}" for col, stats in self.statistics.items() for stat in stats
        ]
        numeric_cols = [col for col in agg_cols if col not in self.date_extremes]
        return [*numeric_cols, self.nunique_column, *self.calendar_features]


ACCOUNTS = HistoryKind(
    name="accounts",
    record_name="account",
    type_column="credit_type",
    indicator_prefix="c",
    dates={"o": "open_date", "c": "closed_date"},
    statistics={
        "loan_amount": ("count", "sum", "mean", "max", "min"),
        "amount_overdue": ("sum", "mean", "max", "min"),
        "open_date": ("max", "min"),
        "closed_date": ("max", "min"),
        "max_delay": ("sum", "max"),
        "avg_delay": ("sum", "max", "min"),
        "loan_duration_m": ("mean", "max", "min"),
        "is_loan_active": ("max",),
    },
)

ENQUIRIES = HistoryKind(
    name="enquiries",
    record_name="enquiry",
    type_column="enquiry_type",
    indicator_prefix="e",
    dates={"e": "enquiry_date"},
    statistics={
        "enquiry_amt": ("count", "sum", "mean", "max", "min"),
        "enquiry_date": ("max", "min"),
    },
)

KINDS = (ACCOUNTS, ENQUIRIES)
NUMERIC_FEATURES = [name for kind in KINDS for name in kind.numeric_features]
DATE_EXTREMES = [name for kind in KINDS for name in kind.date_extremes]
