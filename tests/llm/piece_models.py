"""Small synthetic SentencePiece models for tests, serialized field by field."""

import random
import struct
from itertools import product

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM = 1


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """Encode (field number, value) pairs in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = False) -> bytes:
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    encoded_pieces = [
        _encode_message((1, piece.encode()), (2, score), (3, piece_type))
        for piece, score, piece_type in pieces
    ]
    trainer_spec = _encode_message((3, _UNIGRAM), (35, int(byte_fallback)))
    normalizer_spec = _encode_message((1, b"identity"))
    return _encode_message(
        *((1, piece) for piece in encoded_pieces),
        (2, trainer_spec),
        (3, normalizer_spec),
    )


def random_scores(rng: random.Random, letters: str = "abc") -> dict[str, float]:
    """Generate random log-probabilities for every letter and a sample of longer pieces."""
    longer_pieces = [
        "".join(chars) for length in (2, 3) for chars in product(letters, repeat=length)
    ]
    longer_pieces += ["▁" + piece for piece in [*letters, *longer_pieces]]
    vocab = ["▁", *letters, *rng.sample(longer_pieces, len(longer_pieces) // 2)]
    return {piece: -rng.uniform(2, 9) for piece in vocab}
