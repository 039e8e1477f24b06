"""Tests for trie lookups, Viterbi segmentation and the encode/decode round trip."""

import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from barvault.llm.pieces import PieceModel, decode, encode
from barvault.llm.trie import DoubleArrayTrie
from tests.llm.corpora import generate_text, table, with_extra_columns

KEYS = st.lists(st.sampled_from([0, 1, 2, 97, 255]), max_size=6).map(bytes)


def write_unigram_model(path, scores, byte_fallback=True):
    """Write a synthetic unigram model without normalisation in SentencePiece's protobuf format and return its path."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    normalizer_spec = encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    path.write_bytes(
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(path)


@settings(deadline=None, database=None)
@given(st.dictionaries(KEYS.filter(len), st.integers(0, 99)), KEYS)
def test_trie_prefix_search_matches_brute_force(entries, text):
    expected = sorted(
        (1 + len(key), value) for key, value in entries.items() if text.startswith(key)
    )
    assert DoubleArrayTrie.of(entries).prefixes(b"x" + text, 1) == expected


@pytest.mark.parametrize(
    "letters", ["abcé", "abé▁"], ids=["pieces within words", "pieces across words"]
)
def test_token_ids_match_sentencepiece(spark, tmp_path, letters):
    rng = random.Random(1)
    vocabulary = [
        "▁",
        "▁▁",
        *(
            rng.choice(["", "▁"]) + "".join(rng.sample(letters, rng.randint(1, 4)))
            for _ in range(60)
        ),
    ]
    scores = {piece: -rng.randint(64, 640) / 64 for piece in vocabulary}
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    reference_model = sentencepiece.SentencePieceProcessor(model_file=path)
    model = PieceModel.load(path)
    texts = [
        "".join(rng.choices("aabbcéé  \n日😀", k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    for row in encode(table(spark, enumerate(texts)), model).collect():
        assert row.token_ids == reference_model.encode(row.text)


def test_best_path_finds_highest_scoring_segmentation(piece_model):
    piece_scores = {
        surface: score
        for surface, score in zip(piece_model.surfaces, piece_model.scores)
        if score < 0
    }

    def score_segmentations(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in piece_scores
        ]
        return (
            [
                piece_scores[prefix] + suffix_score
                for prefix in prefixes
                for suffix_score in score_segmentations(word[len(prefix) :])
            ]
            if word
            else [0.0]
        )

    for word in (" unbelievable", " schönkeit", " tokenizers", "    x=1"):
        ids = piece_model.best_path(word.encode())
        assert sum(piece_model.scores[id_] for id_ in ids) == pytest.approx(
            max(score_segmentations(word.encode()))
        )


def test_tie_break_prefers_longer_last_piece(tmp_path):
    model = PieceModel.load(
        write_unigram_model(tmp_path / "tie.model", {"a": -1.5, "aa": -2.5})
    )
    assert [model.surfaces[id_] for id_ in model.best_path(b"aaa")] == [b"a", b"aa"]
    assert model.best_paths([b"aaa"]).to_pylist() == [model.best_path(b"aaa")]


def test_batched_word_segmentation_matches_full_text_segmentation(piece_model):
    rng = random.Random(3)
    texts = [generate_text(rng, 200, lang).encode() for lang in ("aa", "bb", "cc")] + [
        "x𒀀y, 12\n日本".encode(),
        b"schein" * 40,
    ]
    assert piece_model.token_ids(texts).to_pylist() == [
        piece_model.best_path(b" " + text) for text in texts
    ]
    assert piece_model.token_ids([None, b""]).to_pylist() == [[], []]


def test_encode_decode_round_trip_is_lossless(spark, piece_model):
    texts = [
        None,
        "",
        " ",
        "  two  blanks ",
        "tab\tand\r\nbreak\n\n",
        "a ▁ marker▁",
        "𒀀 \x00�😀",
        "<s> <0x41>",
        "same",
    ]
    texts += ["same", generate_text(random.Random(2), 100_000, "cc"), "日本語" * 20_000]
    docs = with_extra_columns(
        table(spark, [(None, text) for text in texts]),
        "token_ids n_tokens decoded round_trip",
    )
    rows = decode(
        encode(docs, piece_model, verify=True), piece_model, into="decoded"
    ).collect()
    assert all(row.round_trip is True for row in rows)
    assert [row.decoded for row in rows] == texts
    assert [row.n_tokens for row in rows] == [len(row.token_ids or []) for row in rows]
    assert (rows[0].token_ids, rows[1].token_ids, rows[8].token_ids) == (
        None,
        [],
        rows[9].token_ids,
    )
    assert decode(encode(table(spark, []), piece_model), piece_model).collect() == []


def test_decode_handles_control_tokens_and_invalid_ids(spark, piece_model):
    word_ids = piece_model.best_path(b" word")
    lead_byte_id = piece_model.byte_ids[0xC3]
    token_ids_df = table(
        spark,
        zip(
            [[1, *word_ids, 2], [*word_ids, lead_byte_id], [*word_ids, -1, None, 10**6]]
        ),
        "token_ids array<int>",
    )
    assert [row.text for row in decode(token_ids_df, piece_model).collect()] == [
        "word",
        "word�",
        "word" + " ⁇ " * 3,
    ]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.load(
            write_unigram_model(
                tmp_path / "plain.model", {"a": -1.5}, byte_fallback=False
            )
        )
