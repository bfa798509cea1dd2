"""Test n-best segmentation against brute force, and decoding against SentencePiece."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jobs
from creditloom.llm.piece_codec import (
    PieceCodec,
    PieceVocabulary,
    explode_segmentations,
)
from creditloom.llm.piece_lattice import Lattice, PieceIndex
from creditloom.llm.texts import to_code_points
from creditloom.llm.tokenizer_files import resolve_tokenizer_path
from creditloom.sources.small import create_small_table
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.piece_models import random_scores, build_unigram_model
from tests.support import read_stored_rows


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec.load(resolve_tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def pieces(codec) -> PieceVocabulary:
    return PieceVocabulary(codec.model_file)


def reference_nbest_scores(
    text: str, ids: dict[str, int], scores, unknown_id: int, n: int
) -> list[float]:
    """Return the top n segmentation scores by keeping the top n for every prefix."""
    best = [[0.0]]
    for end in range(1, len(text) + 1):
        arcs = [
            (start, ids.get(text[start:end]))
            for start in range(max(end - 20, 0), end - 1)
        ]
        arcs.append((end - 1, ids.get(text[end - 1], unknown_id)))
        totals = [
            prefix_score + scores[piece]
            for start, piece in arcs
            if piece is not None
            for prefix_score in best[start]
        ]
        best.append(sorted(totals, reverse=True)[:n])
    return best[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=6), min_size=1, max_size=3),
    st.randoms(),
)
def test_lattice_yields_each_path_once_in_score_order_with_ties(spans, rng):
    names = ["?", "a", "b", "aa", "ab", "ba", "aab", "bcb", "aaaa"]
    ids = {name: i for i, name in enumerate(names) if i}
    scores = -1.0 * np.array(rng.choices([1, 2, 3], k=9))
    codes, offsets = to_code_points(spans, end="")
    lattice = Lattice.forward(PieceIndex(ids, 0).arcs(codes, offsets), offsets, scores)
    actual = list(lattice.paths(range(len(spans))))

    by_span = [reference_nbest_scores(span, ids, scores, 0, 10**6) for span in spans]
    assert [score for score, _ in actual] == sorted(
        sum(np.ix_(*by_span)).ravel(), reverse=True
    )
    assert lattice.second[offsets[1:] - 1].tolist() == [
        [*nbest, -np.inf][1] for nbest in by_span
    ]
    assert len({str(path) for _, path in actual}) == len(actual)
    assert sum(actual[0][1], []) == list(zip(*lattice.best_paths()))


def test_n_best_of_full_texts_matches_reference(spark, codec, pieces):
    rng = random.Random(1)
    texts = [
        generate_text(rng, size, lang)
        for size in (1, 2, 7, 300)
        for lang in ("aa", "bb", "cc")
    ]
    texts += [
        "the same the same the same",
        "    indented\n\ttext  ",
        "a",
        "𝔘𝔫𝔦 ꙮ",
        "z" * 300,
    ]
    actual = explode_segmentations(
        codec.encode(documents(spark, enumerate(texts)), n_best=6)
    ).collect()
    for doc_id, text in enumerate(texts):
        doc_rows = sorted(row for row in actual if row.doc_id == doc_id)
        expected = reference_nbest_scores(
            pieces.model.normalize(text),
            pieces.ids,
            pieces.scores,
            pieces.unknown_id,
            6,
        )
        assert [row.score for row in doc_rows] == expected
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)
        assert {pieces.model.decode(row.ids) for row in doc_rows} == {text}
        if text.isascii() and text.isprintable():
            assert [pieces.scores[row.ids].sum() for row in doc_rows] == expected


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_n_best_matches_sentencepiece(spark, byte_fallback):
    rng = random.Random(4)
    codec = PieceCodec(build_unigram_model(random_scores(rng), byte_fallback))
    pieces = PieceVocabulary(codec.model_file)
    texts = ["".join(rng.choices("aabbcc é", k=size)) for size in range(1, 120, 3)]
    texts += ["", "é", "abcé€𝔘abc", "éé abc éé", "  abc   cab "]
    encoded_df = codec.encode(documents(spark, enumerate(texts)), n_best=5)
    actual = explode_segmentations(encoded_df).collect()
    for doc_id, text in enumerate(texts):
        actual_ids = [row.ids for row in sorted(actual) if row.doc_id == doc_id]
        reference_ids = pieces.model.nbest_encode(text, nbest_size=50)
        # SentencePiece may order paths with tied scores differently.
        expected = [pieces.scores[ids].sum() for ids in reference_ids[:5]]
        assert [pieces.scores[ids].sum() for ids in actual_ids] == pytest.approx(
            expected, abs=1e-3
        )
        assert all(ids in reference_ids for ids in actual_ids)
    canonical = dict(encoded_df.select("doc_id", "canonical_ids").collect())
    assert canonical == dict(enumerate(pieces.model.encode(texts)))


def test_integer_unigram_scores_are_not_treated_as_ranks(spark):
    codec = PieceCodec(
        build_unigram_model({"▁ab": -9.0, "▁": -1.0, "a": -1.0, "b": -2.0})
    )
    actual = explode_segmentations(
        codec.encode(documents(spark, [(1, "ab")]))
    ).collect()
    assert [(row.score, row.ids) for row in sorted(actual)] == [
        (-4, [4, 5, 6]),
        (-9, [3]),
    ]


def test_edge_case_and_long_texts_round_trip(spark, codec, pieces):
    rows = [
        *make_edge_case_documents(10),
        (1, generate_text(random.Random(2), 150_000)),
        (2, " <s> <0x41> "),
        (3, "a▁b"),
    ]
    encoded_df = codec.encode(with_conflicting_columns(documents(spark, rows)))
    actual = encoded_df.select("doc_id", codec.decode("ids"), "lossless").collect()
    # The model encodes a space as ▁, so that character cannot round-trip.
    expected = [(doc_id, text or "", True) for doc_id, text in rows[:-1]] + [
        (3, "a b", False)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    canonical = {doc_id: pieces.model.encode(text or "") for doc_id, text in rows}
    assert dict(encoded_df.select("doc_id", "canonical_ids").collect()) == canonical
    assert codec.encode(documents(spark, [])).isEmpty()


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, codec, pieces):
    rng = random.Random(3)
    id_lists = [rng.choices(range(259, 32_000), k=8) for _ in range(50)]
    id_lists += [
        [],
        [1, *pieces.model.encode("  two 😀\n"), 2],
        [0, 272],
        [272, 0],
        [1, 2],
        [3 + 0xFF, 272],
    ]
    df = create_small_table(
        spark, zip([*id_lists, None, [272, None, -1, 10**6]]), "ids array<int>"
    )
    expected = [
        *map(pieces.model.decode, id_lists),
        None,
        pieces.model.decode([272, 0, 0, 0]),
    ]
    assert [row[0] for row in df.select(codec.decode()).collect()] == expected


def test_sample_document_piece_count_is_close_to_sentencepiece(
    spark, small_dir, pieces
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(small_dir, "documents")
    }
    actual = jobs.piece_segmentations(spark, small_dir).collect()
    assert {row.doc_id: pieces.model.decode(row.ids) for row in actual} == texts
    assert all(
        row.canonical_ids == pieces.model.encode(texts[row.doc_id]) for row in actual
    )
    expected_count = sum(map(len, pieces.model.encode(list(texts.values()))))
    assert sum(row.n_pieces for row in actual) == pytest.approx(
        expected_count, rel=0.05
    )
