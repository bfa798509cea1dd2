"""SentencePiece encoding with N-best segmentations, and decoding (Kudo, 2018).

A segmentation's score is the sum of its pieces' log-probabilities. Unigram models store these
directly. BPE models store merge ranks instead, and the library has no N-best encoding for them.
Because ranks follow frequency, they are converted to probabilities using Zipf's law. Every BPE
lattice path is a valid encoding, but the best path may differ from the canonical encoding produced
by applying the merges, so the canonical encoding is returned as well.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from creditloom.llm.piece_lattice import Lattice, PieceIndex
from creditloom.llm.texts import (
    Kernel,
    as_binaries,
    as_lists,
    unpack_binaries,
    split_spans_by_size,
    to_code_points,
    sizes_to_offsets,
    map_texts,
    sum_segments,
)

SPACE = "▁"
# Unknown characters score this much below the rarest piece, matching SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Scores are quantised to multiples of this so that sums and tie comparisons are exact.
_SCORE_UNIT = 2.0**-22
# Protobuf message appended to a model to disable its dummy prefix and whitespace trimming.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_SLICE_BYTES, _IDS_PER_SLICE = 2 << 20, 1 << 20

_ENCODED_SCHEMA = (
    "ids array<int>, score double, lossless boolean, alternatives array<struct<score: double, "
    "edits: array<struct<start: int, end: int, ids: array<int>>>>>, canonical_ids array<int>"
)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its N-best support, as the library does not expose the type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


class PieceVocabulary:
    """Piece ids, scores and surface forms loaded from a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(model.get_piece_size()))
        pieces = model.id_to_piece(all_ids)
        self.unknown_id = model.unk_id()
        is_byte = np.array(model.is_byte(all_ids))
        is_regular = ~(is_byte | model.is_control(all_ids) | model.is_unknown(all_ids))
        is_usable = is_regular & ~np.array(model.is_unused(all_ids))
        self.ids = {pieces[i]: i for i in np.flatnonzero(is_usable).tolist()}
        self.byte_ids = {
            int(pieces[i][1:-1], 16): i for i in np.flatnonzero(is_byte).tolist()
        }

        usable_scores = np.array(model.get_score(all_ids))[is_usable]
        self.has_ranks = not _is_unigram(model)
        if self.has_ranks:
            zipf_weights = 1 / np.arange(1, len(usable_scores) + 1)
            usable_scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(pieces), usable_scores.min() - _UNKNOWN_PENALTY)
        self.scores[is_usable] = usable_scores
        self.scores = np.rint(self.scores / _SCORE_UNIT) * _SCORE_UNIT

        surfaces = [
            piece.replace(SPACE, " ").encode() if regular else b""
            for piece, regular in zip(pieces, is_regular)
        ]
        surfaces[self.unknown_id] = model.decode([self.unknown_id]).encode()
        for byte, piece_id in self.byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces)
        self._is_silent = np.array([not surface for surface in surfaces])
        adds_space = model.normalize("a").startswith(SPACE)
        self._has_added_space = is_regular & [
            adds_space and piece[0] == SPACE for piece in pieces
        ]

        self._merger = SentencePieceProcessor(
            model_proto=model_proto + _PRESERVE_WHITESPACE_SPEC
        )
        oov_class = f"[^{re.escape(''.join(set().union(*self.ids)))}]"
        self._unknown_runs = (
            None if self.byte_ids else re.compile(f"({oov_class}){oov_class}+")
        )

    def normalise(self, text: str) -> str:
        """Normalise text, collapsing runs of unknown characters if there is no byte fallback."""
        text = self.model.normalize(text)
        return self._unknown_runs.sub(r"\1", text) if self._unknown_runs else text

    def merge(self, spans: list[str]) -> pa.Array:
        """Apply BPE merges to spans of normalised text and return their ids."""
        return pa.array(self._merger.encode(spans, num_threads=1), pa.list_(pa.int32()))

    def spell(self, piece_id: int, code_point: int) -> list[int]:
        """Return the ids for an arc, using byte fallback for unknown characters if available."""
        if piece_id != self.unknown_id or not self.byte_ids:
            return [piece_id]
        return [self.byte_ids[byte] for byte in chr(code_point).encode()]

    def decode(self, ids: pa.Array) -> list[str | None]:
        """Decode ids, treating null or out-of-range ids as unknown and replacing invalid UTF-8."""
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        values = ids.flatten().fill_null(-1).to_numpy()
        values = np.where(
            (values >= 0) & (values < len(self.scores)), values, self.unknown_id
        )
        data, bounds = unpack_binaries(self._surfaces.take(values), np.uint8)
        texts = []
        for is_valid, (start, stop) in zip(
            ids.is_valid().to_pylist(), pairwise(offsets.tolist())
        ):
            first_id = next(
                (i for i in values[start:stop] if not self._is_silent[i]), None
            )
            has_space = first_id is not None and self._has_added_space[first_id]
            text = (
                data[bounds[start] + has_space : bounds[stop]]
                .tobytes()
                .decode(errors="replace")
            )
            texts.append(text if is_valid else None)
        return texts


class _Segmenter:
    """Encodes one slice of texts."""

    def __init__(self, vocab: PieceVocabulary, index: PieceIndex, texts: list[str]):
        code_points, text_starts = to_code_points(
            list(map(vocab.normalise, texts)), end=""
        )
        bounds = index.span_bounds(code_points, text_starts)
        spans = as_binaries(code_points, bounds).dictionary_encode()
        # Represent the texts as indices into the dictionary of distinct spans.
        self._spans = spans.indices.to_numpy()
        self._offsets = np.searchsorted(bounds, text_starts)

        self._pieces, self._texts = vocab, texts
        self._codes, offsets = unpack_binaries(spans.dictionary, np.uint32)
        self._lattice = Lattice.forward(
            index.arcs(self._codes, offsets), offsets, vocab.scores
        )
        self._best = self._lattice.best[offsets[1:] - 1]
        self._least_regret = self._best - self._lattice.second[offsets[1:] - 1]
        self._ids, self._id_offsets = self._best_ids()

    def _best_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-path ids of all distinct spans, and each span's offset into them."""
        ends, ids = self._lattice.best_paths()
        oov_indices = np.flatnonzero(ids == self._pieces.unknown_id)
        sizes = np.ones(len(ids), int)
        fallbacks = [
            self._pieces.spell(ids[i], self._codes[ends[i]]) for i in oov_indices
        ]
        sizes[oov_indices] = list(map(len, fallbacks))
        ids, id_offsets = np.repeat(ids, sizes), sizes_to_offsets(sizes)
        for i, fallback_ids in zip(oov_indices, fallbacks):
            ids[id_offsets[i] : id_offsets[i + 1]] = fallback_ids
        return ids, id_offsets[np.searchsorted(ends, self._lattice.offsets)]

    def encode(self, n_best: int) -> tuple[pa.Array, np.ndarray, list]:
        ids_by_span = as_lists(self._ids, self._id_offsets).take(self._spans)
        bounds = ids_by_span.offsets.to_numpy()
        scores = sum_segments(self._best[self._spans], self._offsets)
        alternatives = [
            self._alternatives(
                self._spans[start:stop], bounds[start : stop + 1], score, n_best - 1
            )
            for (start, stop), score in zip(
                pairwise(self._offsets.tolist()), scores.tolist()
            )
        ]
        return as_lists(ids_by_span.values, bounds[self._offsets]), scores, alternatives

    def canonical_ids(self) -> pa.Array:
        """Return the library's encoding. BPE merges never cross spans, so each is encoded once."""
        if not self._pieces.has_ranks:
            # The library's tie-breaking depends on rounding accumulated over the whole text.
            ids_by_text = self._pieces.model.encode(self._texts, num_threads=1)
            return pa.array(ids_by_text, pa.list_(pa.int32()))
        text = self._codes.tobytes().decode("utf-32-le")
        offsets = self._lattice.offsets.tolist()
        merged = self._pieces.merge(
            [text[start:end] for start, end in pairwise(offsets)]
        )
        ids_by_span = merged.take(self._spans)
        return as_lists(
            ids_by_span.values, ids_by_span.offsets.to_numpy()[self._offsets]
        )

    def _alternatives(
        self, spans: np.ndarray, bounds: np.ndarray, score: float, n: int
    ) -> list:
        """Return the next `n` best paths for a text, as edits to its best path.

        Only the `n` spans with the smallest gap to their second-best score need to be searched.
        Changing each in turn gives `n` paths, and no path that changes another span scores higher.
        """
        if not (n and len(spans)):
            return []
        score_gaps = self._least_regret[spans]
        threshold = np.partition(score_gaps, n - 1)[n - 1] if len(spans) > n else np.inf
        candidates = np.flatnonzero(score_gaps <= threshold)
        selected = np.sort(
            candidates[np.argsort(score_gaps[candidates], kind="stable")[:n]]
        )
        starts, ends = (
            (bounds[idx] - bounds[0]).tolist() for idx in (selected, selected + 1)
        )

        paths = self._lattice.paths(spans[selected])
        best_score, best_path = next(paths)
        return [
            (
                score + path_score - best_score,
                [
                    (
                        start,
                        end,
                        [
                            i
                            for pos, piece_id in arcs
                            for i in self._spell(pos, piece_id)
                        ],
                    )
                    for start, end, arcs, best_arcs in zip(
                        starts, ends, path, best_path
                    )
                    if arcs != best_arcs
                ],
            )
            for path_score, path in islice(paths, n)
        ]

    def _spell(self, pos: int, piece_id: int) -> list[int]:
        return self._pieces.spell(piece_id, self._codes[pos])


@dataclass(frozen=True)
class PieceCodec:
    """Encodes and decodes columns with one SentencePiece model."""

    model_file: bytes

    @classmethod
    def load(cls, path: Path) -> "PieceCodec":
        return cls(path.read_bytes())

    def encode(self, docs_df: DataFrame, n_best: int = 4) -> DataFrame:
        """Compute the `n_best` segmentations of the full text in each (doc_id, text) row.

        Returns `doc_id`, the best `ids` with their `score`, and `alternatives` by descending score.
        Alternatives differ from the best in only a few words, so they are stored as edits; see
        `explode_segmentations`. Short texts may have fewer. Ties are broken deterministically.
        `lossless` indicates whether the text round-trips, which normalisation or an unencodable
        character may prevent. `canonical_ids` is the library's own encoding, as expected by models
        trained without subword sampling.

        Null text is treated as empty and produces no ids. Duplicate rows and null `doc_id` values
        are preserved. Other columns are ignored.
        """
        if n_best < 1:
            raise ValueError("n_best must be 1 or more")

        def make_kernel() -> Kernel:
            vocab = PieceVocabulary(self.model_file)
            index = PieceIndex(vocab.ids, vocab.unknown_id)

            def encode(texts: list[str]) -> list:
                segmenter = _Segmenter(vocab, index, texts)
                ids, scores, alternatives = segmenter.encode(n_best)
                lossless = [
                    decoded == text for decoded, text in zip(vocab.decode(ids), texts)
                ]
                return [ids, scores, lossless, alternatives, segmenter.canonical_ids()]

            return encode

        encoded_col = map_texts(
            "text", make_kernel, _ENCODED_SCHEMA, _SLICE_BYTES
        ).alias("encoded")
        return docs_df.select("doc_id", encoded_col).select("doc_id", "encoded.*")

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode a column of id arrays to text, preserving nulls and omitting control pieces."""

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab = PieceVocabulary(self.model_file)
            for batch in batches:
                sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
                for span in split_spans_by_size(sizes, _IDS_PER_SLICE):
                    yield pa.array(vocab.decode(batch[span]), pa.string())

        return decode(ids)


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode `encode` output into (doc_id, place, score, ids) rows, where place 1 is the best."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        prefix = F.slice(ids, 1, edit["start"])
        suffix = F.slice(ids, edit["end"] + 1, F.size(ids))
        return F.concat(prefix, edit["ids"], suffix)

    rank = F.explode(F.sequence(F.lit(1), F.size("alternatives") + 1)).alias("place")
    alternative = F.get("alternatives", F.col("place") - 2)
    edited_ids = F.aggregate(F.reverse(alternative["edits"]), F.col("ids"), apply_edit)
    return encoded_df.select("*", rank).select(
        "doc_id",
        "place",
        F.coalesce(alternative["score"], "score").alias("score"),
        F.coalesce(edited_ids, "ids").alias("ids"),
    )
