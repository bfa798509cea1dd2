"""Rule-based quality filtering at the document and host level.

If most of a host's pages fail the rules, all of its pages are rejected, including those that
pass. Raw failure rates are unreliable for hosts with few pages, so rates are shrunk towards
a beta prior fitted on all hosts (empirical Bayes). Only DataFrame functions are used.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.columns import WORD_PATTERN, bind, null_to_empty, words
from creditloom.llm.relations import lookup_join
from creditloom.sources.scratch import store

WINDOW_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
ANY_RULE = "any_rule"

# Bounds on the prior strength, as an equivalent number of documents. If all hosts have the same
# rate, the uncapped estimate is infinite and no evidence could move a host away from the prior.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_duplicate_line_percent: int = 50
    max_symbols_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    # Reject a host whose failure rate exceeds this by the margin, in posterior standard deviations.
    max_host_failure_rate: float = 0.5
    margin_in_deviations: float = 1.645

    def base_failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the output of `measure`."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        allowed_duplicates = self.max_duplicate_line_percent * F.col("n_lines")
        return self.base_failures() | {
            "duplicate_lines": 100 * F.col("n_dup_lines") > allowed_duplicates,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit the prior to the moments of the raw host rates, excluding sampling variance."""
        between_host_variance = variance - mean * (1 - mean) * mean_inverse_size
        if between_host_variance <= 0:
            return cls(mean, _MAX_STRENGTH)
        strength = (
            mean * (1 - mean) * (1 - mean_inverse_size) / between_host_variance - 1
        )
        return cls(mean, min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH))

    def shrink(self, n_failed: Column, n_documents: Column) -> Column:
        return (n_failed + self.mean * self.strength) / (n_documents + self.strength)


class QualityResults(NamedTuple):
    documents: DataFrame
    hosts: DataFrame
    priors: dict[str, BetaPrior]


def domain(origin: Column | str) -> Column:
    """Extract the lowercase host from a URL or bare host name, without a `www.` or `m.` prefix."""
    normalised = F.lower(F.trim(origin))
    host = F.regexp_extract(
        normalised, r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    stripped = F.regexp_replace(
        F.when(host != "", host).otherwise(normalised), r"^(www|m)\.|\.$", ""
    )
    return F.nullif(stripped, F.lit(""))


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of the windows that occur more than once."""

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            previous = F.get(sorted_windows, index - 1)
            following = F.get(sorted_windows, index + 1)
            return (entry["words"] == previous["words"]) | (
                entry["words"] == following["words"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    indexed = F.transform(
        windows, lambda text, i: F.struct(text.alias("words"), i.alias("at"))
    )
    return bind(F.sort_array(indexed), find_duplicate_positions)


def _count_covered_words(starts: Column) -> Column:
    def count_until_next_window(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS))

    word_counts = F.transform(starts, count_until_next_window)
    return F.aggregate(word_counts, F.lit(0), lambda total, n_words: total + n_words)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows. Texts without repeats skip the sort."""

    def get_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )

    def count_repeated(windows: Column) -> Column:
        has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeat,
            bind(_find_repeated_window_starts(windows), _count_covered_words),
        ).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW_WORDS), get_window
    )
    return F.when(
        F.size(tokens) > WINDOW_WORDS, bind(windows, count_repeated)
    ).otherwise(0)


def measure(docs: DataFrame, origin: str) -> DataFrame:
    """Return `doc_id`, `host` and the quality metrics for each row, without a shuffle."""
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    parsed = docs.select(
        "doc_id",
        domain(origin).alias("host"),
        null_to_empty("text").alias("text"),
        words("text").alias("words"),
        lines.alias("lines"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
    }
    metric_columns = (
        metric.cast("long").alias(name) for name, metric in metrics.items()
    )
    return parsed.select("doc_id", "host", *metric_columns)


def _fit_priors(
    host_counts: DataFrame, rules: list[str]
) -> tuple[int, dict[str, BetaPrior]]:
    """Return the number of hosts and each rule's prior. All hosts are weighted equally."""
    rates = [F.col(f"n_{rule}") / F.col("n_documents") for rule in rules]
    moments = [
        F.array(F.avg(r), F.var_pop(r), F.avg(1 / F.col("n_documents"))) for r in rates
    ]
    n_hosts, *moment_values = host_counts.agg(F.count("*"), *moments).first()
    return n_hosts, {
        rule: (
            BetaPrior.from_moments(*rule_moments)
            if n_hosts
            else BetaPrior(0.0, _MIN_STRENGTH)
        )
        for rule, rule_moments in zip(rules, moment_values, strict=True)
    }


def evaluate_quality(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> QualityResults:
    """Apply the quality rules to each document and evaluate each host by its failure rate.

    `origin` names a column of URLs or host names. `hosts` has each host's failure count and shrunk
    rate per rule, and `host_rejected`. `documents` has one row per input row, with the metrics from
    `measure`, `failed_rules`, `base_failed` (too short or repetitive), `host_failure_rate`,
    `host_rejected` and `kept` (true if it passes every rule and its host is not rejected).

    Null text is treated as empty, so it fails as too short. Documents without a host are evaluated
    on the rules alone. Duplicate rows are counted separately, rows with a null `doc_id` are
    preserved, and other columns are ignored.
    """
    metrics = store(measure(docs, origin))
    failed_names = F.array(
        *(F.when(failed, rule) for rule, failed in rules.failures().items())
    )
    evaluated = metrics.withColumns(
        {
            "failed_rules": F.array_compact(failed_names),
            "base_failed": F.greatest(*rules.base_failures().values()),
        }
    )
    failures = rules.failures() | {ANY_RULE: F.size("failed_rules") > 0}
    failure_counts = [
        F.count_if(failed).alias(f"n_{rule}") for rule, failed in failures.items()
    ]
    by_host = evaluated.filter("host IS NOT NULL").groupBy("host")
    host_counts = store(by_host.agg(F.count("*").alias("n_documents"), *failure_counts))

    n_hosts, priors = _fit_priors(host_counts, list(failures))
    n_docs = F.col("n_documents")
    rate = F.col(f"{ANY_RULE}_rate")
    rates = {
        f"{rule}_rate": priors[rule].shrink(F.col(f"n_{rule}"), n_docs)
        for rule in priors
    }
    stddev = F.sqrt(rate * (1 - rate) / (n_docs + priors[ANY_RULE].strength + 1))
    is_rejected = (
        rate - rules.margin_in_deviations * stddev > rules.max_host_failure_rate
    )
    hosts = host_counts.withColumns(rates).withColumn("host_rejected", is_rejected)

    host_status = hosts.select("host", rate.alias("host_failure_rate"), "host_rejected")
    documents = (
        lookup_join(evaluated, host_status, "host", n_hosts, spread_by="doc_id")
        .fillna(False, ["host_rejected"])
        .withColumn("kept", ~failures[ANY_RULE] & ~F.col("host_rejected"))
    )
    return QualityResults(documents, hosts, priors)
