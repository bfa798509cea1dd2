"""Executor-side text utilities: size-bounded batching and NumPy arrays of characters and words."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# SplitMix64 constants (all odd).
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

# Maps a slice of texts to one column per output field.
Kernel = Callable[[list[str]], Sequence]


def split_spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, whole texts) batches of about `max_bytes`. Nulls become empty strings."""
    for span in split_spans_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield span, [text or "" for text in texts[span].to_pylist()]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    The default batch of 10,000 documents is held in several copies outside the JVM heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _coalesce_batches(
    batches: Iterator[pa.Array], min_bytes: int
) -> Iterator[pa.Array]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(texts.nbytes for texts in buffered) >= min_bytes:
            yield pa.concat_arrays(buffered)
            buffered = []
    if buffered:
        yield pa.concat_arrays(buffered)


def map_texts(
    text: Column | str,
    make_kernel: Callable[[], Kernel],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a `schema` struct with an Arrow UDF. `make_kernel` runs once per task."""
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in _coalesce_batches(batches, max_bytes):
            for _, texts in iter_text_slices(batch, max_bytes):
                pairs = zip(kernel(texts), arrow_fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in pairs]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # The UDF is deterministic. The flag only stops a filter on its result from running it twice.
    return apply_kernel.asNondeterministic()(text)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over the segments of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binaries(binaries: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary array; the inverse of `as_binaries`."""
    binaries = binaries.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys`, returning their codes and one representative index per code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    key_indices = np.empty(len(encoded.dictionary), np.int64)
    key_indices[codes] = np.arange(len(keys))
    return codes, key_indices


def find_indices(value_set: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `value_set`, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(value_set)).fill_null(-1).to_numpy()


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection with full avalanche."""
    keys = (keys ^ (keys >> 30)) * np.uint64(_MIX_1)
    keys = (keys ^ (keys >> 27)) * np.uint64(_MIX_2)
    return keys ^ (keys >> 31)


def extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Update each sequence hash with the next element, given in `following`."""
    return mix64(hashes * np.uint64(_GOLDEN) + following)


def is_letter(char: str) -> bool:
    """Check for a Unicode letter or mark. Many scripts write their vowels as marks."""
    return unicodedata.category(char)[0] in "LM"


def is_alphanumeric(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"


def is_not_space(char: str) -> bool:
    return char not in " \t\n\v\f\r"


def to_code_points(
    texts: Sequence[str], end: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts, each terminated by `end`."""
    code_points = np.frombuffer(end.join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets([len(text) + len(end) for text in texts])


def fold_case(code_points: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Map characters matching `predicate` to positive case-insensitive codes, and others to 0."""
    lookup = np.bincount(code_points).astype(np.uint64)
    for code in np.flatnonzero(lookup).tolist():
        lookup[code] = ord(chr(code).lower()[0]) + 1 if predicate(chr(code)) else 0
    return lookup.take(code_points)


class Words(NamedTuple):
    """The words in a batch of texts. Character positions are indices into `codes`."""

    codes: np.ndarray
    text_starts: np.ndarray
    # Per word: a 64-bit hash of its lowercase form, and its start and end positions.
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text i contains the words in the range [offsets[i], offsets[i + 1]).
    offsets: np.ndarray


def split_words(
    texts: Sequence[str], is_word_char: Callable[[str], bool] = is_alphanumeric
) -> Words:
    """Split texts into words and hash them without creating a Python object per word."""
    codes, text_starts = to_code_points(texts)
    folded = fold_case(codes, is_word_char)
    boundaries = np.flatnonzero(np.diff(folded > 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Compute a polynomial hash over the whole slice, then rescale each word to the same power.
    powers = np.cumprod(np.full(len(codes) + 1, _GOLDEN, np.uint64))
    folded *= powers[:-1]
    aligned = np.add.reduceat(folded, starts) * powers[len(codes) - starts]
    hashes = mix64(aligned * np.uint64(pow(_GOLDEN, -len(codes), 2**64)))
    return Words(
        codes, text_starts, hashes, starts, ends, np.searchsorted(starts, text_starts)
    )
