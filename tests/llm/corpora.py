"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.small import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ne ra so pa ki no".split(),
    "bb": "sch erg und ich aft ung ber zw ö ft".split(),
    "cc": "qué ión lla ás de cio ñe ro vía es".split(),
}

# Edge cases for tokenization, hashing and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "12 34 !!",
    "a b c\x85d\x1ce\0f",
    "😀 👩‍👩‍👧 İstanbul ǅ ẞ é 漢字かな",
    "x" * 5000,
    "line\r\nline\r\n\r\nline",
]

# Names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = """key size score kept id row count n words lines host digest set found weight target cut
    epochs toxic family place held_out _key _salt bucket notices encoded row_key a.b""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    return create_small_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(start_id: int) -> list[tuple]:
    """Return edge-case rows numbered from `start_id`, a duplicate row and a row with a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, "ka lo mi tu ne ra so"], start_id))
    return [*rows, rows[-1], (None, "no id ka lo")]


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to (smallest id in its connected component, degree)."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = (root, len(neighbours[node]))
                stack += neighbours[node]
    return components
