"""Cached token counting, to avoid re-encoding a text with the same tokenizer.

The cache is a Parquet table of (digest, n_tokens), partitioned by tokenizer version. Each run joins
its text digests to the cache, encodes one text per missing digest, and appends the counts.
"""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditloom.llm.columns import null_to_empty
from creditloom.llm.relations import with_join_hint, lookup_join
from creditloom.llm.texts import (
    Kernel,
    as_binaries,
    unpack_binaries,
    map_texts,
    sum_segments,
    iter_text_slices,
)
from creditloom.sources.filesystem import SharedPath
from creditloom.sources.scratch import store

_WARM_CACHE_FRACTION = 0.25
_CACHE_SCHEMA = "digest binary, n_tokens long"

# Larger slices make word deduplication more effective. Encodings use a lot of memory, so each
# tokenizer call gets a much smaller batch.
_SLICE_BYTES = 12 << 20
_BYTES_PER_CALL = 128 << 10


def _count_tokens(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    counts = np.empty(len(texts), np.int64)
    for span, batch in iter_text_slices(texts, _BYTES_PER_CALL):
        counts[span] = list(
            map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
        )
    return counts


def _count_tokens_by_word(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Return the same counts as `_count_tokens`, encoding each distinct word only once.

    The ByteLevel regex always splits before a space adjacent to a visible ASCII character.
    """
    data, offsets = unpack_binaries(texts, np.uint8)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & is_visible[:-1]
    is_visible[offsets[offsets < len(data)]] = False
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = as_binaries(data, boundaries).dictionary_encode()
    counts = _count_tokens(tokenizer, words.dictionary.cast(pa.large_string()))
    return sum_segments(
        counts[words.indices.to_numpy()], np.searchsorted(boundaries, offsets)
    )


@dataclass(frozen=True)
class _JsonTokenizer:
    """Adapter for a Hugging Face `tokenizers` JSON file."""

    content: bytes
    library = "tokenizers"

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def normalises(self) -> bool:
        return json.loads(self.content).get("normalizer") is not None

    def _splits_at_spaces(self) -> bool:
        config = json.loads(self.content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in config.get("added_tokens", [])
            )
        )

    def normaliser(self) -> Callable[[str], bytes]:
        tokenizer = self._load()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

        def normalise(text: str) -> bytes:
            # Added tokens match before normalisation. The 0xFF prefix never occurs in valid UTF-8.
            if any(token in text for token in added_tokens):
                return b"\xff" + text.encode()
            return tokenizer.normalizer.normalize_str(text).encode()

        return normalise

    def counter(self, spark: SparkSession) -> Kernel:
        # Broadcast so workers reuse one tokenizer across tasks; the library never fully frees one.
        broadcast = spark.sparkContext.broadcast(self._load())
        count_fn = _count_tokens_by_word if self._splits_at_spaces() else _count_tokens

        def count_tokens(texts: list[str]) -> list:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            return [count_fn(broadcast.value, pa.array(texts, pa.large_string()))]

        return count_tokens


@dataclass(frozen=True)
class _SentencePieceTokenizer:
    """Adapter for a `sentencepiece` model file."""

    content: bytes
    library = "sentencepiece"
    normalises = True

    def normaliser(self) -> Callable[[str], bytes]:
        model = SentencePieceProcessor(model_proto=self.content)
        return lambda text: model.normalize(text).encode()

    def counter(self, spark: SparkSession) -> Kernel:
        broadcast = spark.sparkContext.broadcast(
            SentencePieceProcessor(model_proto=self.content)
        )
        return lambda texts: [[len(broadcast.value.encode(text)) for text in texts]]


_TOKENIZERS_BY_SUFFIX = {".json": _JsonTokenizer, ".model": _SentencePieceTokenizer}


def _make_digest_kernel(tokenizer: _JsonTokenizer | _SentencePieceTokenizer) -> Kernel:
    normalise = tokenizer.normaliser()
    return lambda texts: [[hashlib.sha256(normalise(text)).digest() for text in texts]]


class TokenCountCache:
    """Token count cache for one `.json` or `.model` tokenizer file, in a shared `cache_dir`.

    Each combination of tokenizer file and library version has its own partition. The cache is
    append-only, and duplicate entries from concurrent runs do not affect results.
    """

    def __init__(self, cache_dir: SharedPath, tokenizer_file: Path):
        if tokenizer_file.suffix not in _TOKENIZERS_BY_SUFFIX:
            raise ValueError(f"expected a .json or .model file, got {tokenizer_file}")
        self._tokenizer = _TOKENIZERS_BY_SUFFIX[tokenizer_file.suffix](
            tokenizer_file.read_bytes()
        )
        lib_version = f"{self._tokenizer.library} {version(self._tokenizer.library)}\n"
        self.version = hashlib.sha256(
            lib_version.encode() + self._tokenizer.content
        ).hexdigest()
        self._partition = cache_dir / f"tokenizer={self.version}"

    def entries(self) -> DataFrame:
        """Return the currently cached (digest, n_tokens) rows."""
        spark = self._partition.spark
        if not self._partition.exists():
            return spark.range(0).selectExpr("binary(NULL) AS digest", "id AS n_tokens")
        return spark.read.schema(_CACHE_SCHEMA).parquet(str(self._partition))

    def count_tokens(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each (doc_id, text) row.

        Counts match the library's for the full text, with no special tokens added. Texts that the
        tokenizer normalises to the same value have the same count and share a cache entry. Null
        text is treated as empty. Duplicate rows and null ids are kept; other columns are ignored.
        """
        texts = docs_df.select("doc_id", null_to_empty("text").alias("text"))
        texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
        n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
        keyed_df = store(texts.select("doc_id", "row_key", n_bytes, self._digest()))

        digests_df = keyed_df.groupBy("digest").agg(F.min("row_key").alias("row_key"))
        misses_df = store(
            digests_df.join(self.entries(), "digest", "anti").select("row_key")
        )
        n_rows = keyed_df.count()
        n_misses = misses_df.count()
        if n_misses:
            # A warm cache's few misses can be broadcast to avoid shuffling the texts. A cold cache's
            # misses grow with the corpus, so they are never broadcast.
            is_warm = n_misses <= _WARM_CACHE_FRACTION * n_rows
            keys_df = (
                with_join_hint(misses_df, n_misses)
                if is_warm
                else misses_df.hint("shuffle_hash")
            )
            self._add(texts.join(keys_df, "row_key", "semi"))

        cache_df = (
            self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        lookup_df = cache_df.join(digests_df, "digest", "semi")
        counts_df = lookup_join(
            keyed_df, lookup_df, "digest", n_rows, spread_by="row_key"
        )
        return counts_df.select("doc_id", "n_bytes", "n_tokens")

    def _digest(self) -> Column:
        if not self._tokenizer.normalises:
            return F.unhex(F.sha2("text", 256)).alias("digest")
        result = map_texts(
            "text", partial(_make_digest_kernel, self._tokenizer), "digest binary"
        )
        return result["digest"].alias("digest")

    def _add(self, misses_df: DataFrame) -> None:
        """Append token counts for cache misses. Only duplicate (doc_id, text) rows appear twice."""
        kernel = self._tokenizer.counter(misses_df.sparkSession)
        result = map_texts("text", lambda: kernel, "n_tokens long", _SLICE_BYTES)
        new_entries_df = misses_df.select(
            self._digest(), result["n_tokens"].alias("n_tokens")
        )
        new_entries_df.distinct().write.parquet(str(self._partition), mode="append")
