"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate `text` after its first `n_words` words, preserving whitespace."""
    return F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it in an array lambda."""
    return F.transform(F.array(value), func)[0]
