"""Segmentation lattices over vocabulary pieces, with Viterbi and N-best path search.

Every path has a boundary between two characters that are never adjacent in any piece. A text
therefore splits into independent spans, mostly words, and each distinct span's lattice is built once.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from creditloom.llm.texts import to_code_points, find_indices

_CODE_BITS = 21
_PAIR_BITS = 22
_PAIR_FACTOR = 0x9E3779B1
_NO_PIECE = -1


def _hash_pairs(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(_PAIR_FACTOR) + code_points[1:]) & (
        (1 << _PAIR_BITS) - 1
    )


class PieceIndex:
    """Vectorised trie that matches vocabulary pieces at every position in a text."""

    def __init__(self, ids: dict[str, int], unknown_id: int):
        self._unknown_id = unknown_id
        # Each trie level holds its nodes' (parent, character) keys and piece ids.
        self._levels, parents = [], {"": 0}
        for length in range(1, max(map(len, ids)) + 1):
            prefixes = list(
                dict.fromkeys(piece[:length] for piece in ids if len(piece) >= length)
            )
            keys = [
                parents[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
            piece_ids = [ids.get(prefix, _NO_PIECE) for prefix in prefixes]
            self._levels.append((np.array(keys), np.array(piece_ids, np.int32)))
            parents = dict(zip(prefixes, count()))
        # Hash collisions are harmless: they only make spans longer.
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        code_points, starts = to_code_points(list(ids), end="")
        self._may_join[np.delete(_hash_pairs(code_points), starts[1:-1] - 1)] = True

    def span_bounds(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return the positions that no piece can cross."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[_hash_pairs(code_points)]
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)

    def arcs(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the arc matrix: [i, k] is the id of the piece of length k + 1 ending at position i.

        Arcs stay within a span. An out-of-vocabulary character gets its own unknown-piece arc.
        """
        arcs = np.full((len(code_points), len(self._levels)), _NO_PIECE, np.int32)
        is_span_end = np.zeros(len(code_points), bool)
        is_span_end[offsets[1:] - 1] = True
        pos = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for level, (keys, piece_ids) in enumerate(self._levels):
            nodes = find_indices(keys, nodes << _CODE_BITS | code_points[pos]).astype(
                np.int64
            )
            pos, nodes = pos[nodes >= 0], nodes[nodes >= 0]
            arcs[pos, level] = piece_ids[nodes]
            has_next = ~is_span_end[pos]
            pos, nodes = pos[has_next] + 1, nodes[has_next]
        arcs[arcs[:, 0] == _NO_PIECE, 0] = self._unknown_id
        return arcs


@dataclass(frozen=True)
class Lattice:
    """Lattices for a batch of spans after the Viterbi forward pass, indexed by character."""

    offsets: np.ndarray
    arcs: np.ndarray
    # Indexed by piece id, with a trailing -inf sentinel for missing arcs.
    scores: np.ndarray
    # Best and second-best path scores from the start of the span through each character.
    best: np.ndarray
    second: np.ndarray
    # Backpointer: the column of `arcs` that ends the best path. Ties go to the longest piece.
    choice: np.ndarray

    @classmethod
    def forward(
        cls, arcs: np.ndarray, offsets: np.ndarray, scores: np.ndarray
    ) -> "Lattice":
        """Run the Viterbi forward pass over all spans at once, one character per step."""
        scores = np.append(scores, -np.inf)
        lengths = np.diff(offsets)
        best = np.zeros(len(arcs))
        second_best = np.zeros(len(arcs))
        backpointers = np.zeros(len(arcs), np.int16)
        starts = offsets[:-1]
        for step in range(lengths.max(initial=0)):
            starts = starts[lengths > step]
            lengths = lengths[lengths > step]
            pos = starts + step
            rows = np.arange(len(starts))
            width = min(step + 1, arcs.shape[1])
            path_scores = best[pos[:, np.newaxis] - np.arange(1, width + 1)]
            path_scores[:, step:] = 0
            path_scores += scores[arcs[pos, :width]]
            backpointers[pos] = best_arc = (
                width - 1 - path_scores[:, ::-1].argmax(axis=1)
            )
            best[pos] = path_scores[rows, best_arc]
            runner_up = np.where(
                best_arc == step, -np.inf, second_best[pos - best_arc - 1]
            )
            path_scores[rows, best_arc] = runner_up + scores[arcs[pos, best_arc]]
            second_best[pos] = path_scores.max(axis=1)
        return cls(offsets, arcs, scores, best, second_best, backpointers)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack each span's best path, returning the last position and id of every piece."""
        is_piece_end = np.zeros(len(self.arcs), bool)
        starts = self.offsets[:-1]
        pos = self.offsets[1:] - 1
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - self.choice[pos] - 1
            starts, pos = starts[pos >= starts], pos[pos >= starts]
        ends = np.flatnonzero(is_piece_end)
        return ends, self.arcs[ends, self.choice[ends]]

    def paths(
        self, spans: Sequence[int]
    ) -> Iterator[tuple[float, list[list[tuple[int, int]]]]]:
        """Enumerate all paths through a sequence of spans, best first, by backward A* search.

        Each hypothesis is a path suffix. The forward score is an exact heuristic for the remaining
        prefix, so only suffixes of requested paths are expanded. Yields each path's score and, per
        span, its pieces as (last character position, id).
        """
        starts = self.offsets[spans].tolist()
        ends = (self.offsets[np.add(spans, 1)] - 1).tolist()
        # Break ties in LIFO order, so a path is completed before an equal-scoring one is started.
        tiebreak = count(0, -1)
        heap = [
            (
                -float(self.best[ends].sum()),
                next(tiebreak),
                len(spans) - 1,
                ends[-1],
                None,
            )
        ]
        arc_cache = {}
        while heap:
            cost, _, i, pos, tail = heapq.heappop(heap)
            if i < 0:
                pieces_by_span = [[] for _ in spans]
                while tail:
                    i, piece, tail = tail
                    pieces_by_span[i].append(piece)
                yield -cost, pieces_by_span
                continue
            if pos not in arc_cache:
                arc_cache[pos] = self._regrets(starts[i], pos)
            for gap, prev_pos, piece in arc_cache[pos]:
                head = (i, prev_pos) if prev_pos >= starts[i] else (i - 1, ends[i - 1])
                heapq.heappush(
                    heap, (cost + gap, next(tiebreak), *head, (i, (pos, piece), tail))
                )

    def _regrets(self, start: int, pos: int) -> list[tuple[float, int, int]]:
        """Return (gap to the best score, previous position, piece id) for each arc into `pos`."""
        incoming_arcs = []
        forward_score = self.best.item
        score = self.scores.item
        for column, piece_id in enumerate(self.arcs[pos].tolist()):
            if piece_id != _NO_PIECE:
                prev_pos = pos - column - 1
                total = (forward_score(prev_pos) if prev_pos >= start else 0.0) + score(
                    piece_id
                )
                incoming_arcs.append((forward_score(pos) - total, prev_pos, piece_id))
        return incoming_arcs
