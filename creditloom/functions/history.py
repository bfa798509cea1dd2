"""Payment histories: days past due, encoded as three digits per month, oldest month first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_PER_MONTH = 3

# Most months are paid on time, so matching a whole run of them at once is much cheaper than
# matching each month separately.
_ON_TIME_RUN_OR_MONTH_PATTERN = "(?:000)++|.{1,3}"


def _is_all_zeros(text: Column) -> Column:
    """Check whether `text` is all zeros. This fast path lets most histories skip the regex."""
    return text == F.repeat(F.lit("0"), F.octet_length(text))


def is_unreadable_history(text: Column) -> Column:
    """Check whether `text` contains anything other than ASCII digits. Never returns null."""
    return text.isNotNull() & ~_is_all_zeros(text) & text.rlike("[^0-9]")


def history_months(text: Column) -> Column:
    """Count the months in a valid history without decoding. A partial last group counts as one."""
    n_digits = F.coalesce(F.octet_length(text), F.lit(0))
    return F.ceil(n_digits / DIGITS_PER_MONTH).cast("int")


def decode_history(text: Column) -> Column:
    """Decode a history into an array of delays: '00001402' -> [0, 14, 2]. Null and '' yield []."""
    runs = F.regexp_extract_all(text, F.lit(_ON_TIME_RUN_OR_MONTH_PATTERN), 0)
    delays = F.transform(
        runs, lambda run: F.array_repeat(run.try_cast("int"), history_months(run))
    )
    zeros = F.array_repeat(F.lit(0), history_months(text))
    return F.when(~_is_all_zeros(text), F.flatten(delays)).otherwise(zeros)


def _format_zero_history(n_months: Column) -> Column:
    return F.concat(F.lit("[0"), F.repeat(F.lit(", 0"), n_months - 1), F.lit("]"))


def history_to_text(delays: Column) -> Column:
    """Serialize delays to the staging format, a list string such as '[0, 14, 2]'."""
    all_on_time = F.array_max(delays) == 0
    return F.when(all_on_time, _format_zero_history(F.size(delays))).otherwise(
        delays.cast("string")
    )


def history_from_text(text: Column) -> Column:
    """Parse the output of `history_to_text` as data, never as code. Malformed input yields null."""
    # An all-zero list string also uses three characters per month.
    n_months = history_months(text)
    zeros = F.when(
        text == _format_zero_history(n_months), F.array_repeat(F.lit(0), n_months)
    )
    return zeros.otherwise(F.from_json(text, "array<int>"))


def max_delay(delays: Column) -> Column:
    """Return the maximum delay, or 0 for an empty history."""
    return F.coalesce(F.array_max(delays), F.lit(0))


def avg_delay(delays: Column) -> Column:
    """Return the mean delay including on-time months, or 0 for an empty history."""
    total = F.aggregate(delays, F.lit(0).cast("long"), lambda acc, delay: acc + delay)
    return F.when(F.array_max(delays) > 0, total / F.size(delays)).otherwise(0.0)
