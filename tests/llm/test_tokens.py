"""Tests for the token store and both tokenizers' parity with their libraries, on synthetic text."""

import random
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from batchspectra.llm import arrays, perfect_hash, word_cache
from batchspectra.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from batchspectra.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from batchspectra.llm.token_ids import TextEncoder
from batchspectra.llm.token_store import TokenStore, write_token_store
from tests.compare import collect_sorted_rows
from tests.llm.made_up import make_df

# A field appended to a serialized protobuf overrides its earlier value, so appending these bytes
# to a model file changes its algorithm or whitespace handling.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACES_PROTO = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"

FRAGMENTS = [
    *"the in er tion é ß 語 ла a e t s n 1 23".split(),
    *". , - = * ' 's 'll <|endoftext|> <s> \U0001f600".split(),
    *(" ", " ", " ", "\n", "\t", "\r\n", "\xa0", "\u3000", "\u2003"),
    *("\x85", "\x1c", "\0", "\u2581"),
]


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    rng = random.Random(0)

    def random_fragment() -> str:
        return rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 19])

    return [
        "".join(random_fragment() for _ in range(rng.randint(0, 12)))
        for _ in range(3000)
    ]


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    return arrays.list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()


@pytest.mark.parametrize(
    "change", [b"", REMOVE_EXTRA_WHITESPACES_PROTO, NO_DUMMY_PREFIX_PROTO]
)
def test_viterbi_search_matches_reference_bpe_ids(tokenizer_dir, jumbles, change):
    model_proto = (tokenizer_dir / PIECE_MODEL).read_bytes() + change
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert encode_texts(codec, jumbles) == reference.encode(jumbles)
    decoded = codec.decode(*codec.encode(pa.array(jumbles)))
    assert decoded.to_pylist() == list(map(reference.decode, reference.encode(jumbles)))
    assert encode_texts(codec, [None, ""]) == [[], []]


def test_viterbi_search_finds_optimal_unigram_path(tokenizer_dir, jumbles):
    model_proto = (tokenizer_dir / PIECE_MODEL).read_bytes() + UNIGRAM_MODEL_PROTO
    reference = SentencePieceProcessor(model_proto=model_proto)
    for actual_ids, reference_ids in zip(
        encode_texts(PieceCodec(model_proto), jumbles), reference.encode(jumbles)
    ):
        assert reference.decode(actual_ids) == reference.decode(reference_ids)
        # SentencePiece sums scores in single precision, so it sometimes picks a suboptimal path.
        assert sum(map(reference.get_score, actual_ids)) >= sum(
            map(reference.get_score, reference_ids)
        )


def test_encode_decode_round_trip_in_spark(spark, tokenizer_dir):
    rows = [(1, " two  spaces\n"), (2, ""), (3, "語\U0001f600" * 30_000), (3, "again")]
    model_path = str(tokenizer_dir / PIECE_MODEL)
    encoded_df = encode_pieces(make_df(spark, "documents", rows), model_path)
    assert collect_sorted_rows(decode_pieces(encoded_df, model_path)) == sorted(rows)


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer_dir):
    rows = [(1, None), (2, [1, 2]), (3, [3 + 0xFF]), (4, [3 + 0x61, None, -5, 10**6])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = decode_pieces(encoded_df, str(tokenizer_dir / PIECE_MODEL))
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "\ufffd"),
        (4, "a" + " \u2047 " * 3),
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_full_word_cache_does_not_change_token_ids(
    tokenizer_dir, jumbles, monkeypatch, name
):
    monkeypatch.setattr(word_cache, "N_SLOTS", 2048)
    tokenizer_json = (tokenizer_dir / name).read_text()
    encoder = TextEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [
        reference.encode(text, add_special_tokens=False).ids for text in jumbles
    ]
    assert [
        ids for batch in batched(jumbles, 20) for ids in encode_texts(encoder, batch)
    ] == expected
    assert encode_texts(encoder, jumbles) == expected
    assert 0 < encoder.cache.n_words < 2048


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 5, 64, 50_000])
def test_perfect_hash_is_minimal(n_keys):
    keys = arrays.mix64(np.arange(n_keys) * 7 - 9)
    pilots = perfect_hash.find_pilots(keys)
    assert sorted(perfect_hash.lookup_slots(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([4, 4], np.uint64))


TEXTS = {
    -(2**63): "least",
    **{n * n: f"text number {n}" for n in range(60)},
    2**63 - 1: None,
}


@pytest.fixture(scope="module", params=[2, 70_000], ids=["16 bits", "32 bits"])
def written(request, spark, tokenizer_dir, tmp_path_factory) -> tuple[Path, dict]:
    """Write a token store and return its directory and the expected token IDs per document."""
    store_dir = tmp_path_factory.mktemp("stores") / "a 1%"
    tokenizer_path = str(tokenizer_dir / BYTE_TOKENIZER)
    write_token_store(
        make_df(spark, "documents", TEXTS.items()),
        str(store_dir),
        tokenizer_path,
        request.param,
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    return store_dir, {
        doc_id: [*encode(text or "").ids, request.param]
        for doc_id, text in TEXTS.items()
    }


def test_shards_contain_raw_token_ids_in_key_order(spark, written):
    store_dir, expected_ids = written
    id_type = TokenStore.open(spark, str(store_dir)).id_type
    shards = sorted(store_dir.glob("*.bin"))
    assert len(shards) > 1
    assert [
        token_id for shard in shards for token_id in np.fromfile(shard, id_type)
    ] == sum(expected_ids.values(), [])


def test_lookup_returns_tokens_only_for_stored_keys(spark, written):
    store_dir, expected_ids = written
    store = TokenStore.open(spark, str(store_dir))
    assert {doc_id: list(store.get(doc_id)) for doc_id in expected_ids} == expected_ids
    assert all(
        store.get(doc_id) is None
        for doc_id in range(-50, 200)
        if doc_id not in expected_ids
    )
    keys_df = make_df(spark, "documents", zip([9, 9, 10, None, 16, 2500]))
    assert collect_sorted_rows(store.fetch(keys_df), "doc_id", "ids") == [
        (doc_id, expected_ids[doc_id]) for doc_id in (9, 16, 2500)
    ]


def test_overwriting_store_or_opening_incomplete_store_raises(
    spark, written, tokenizer_dir, tmp_path
):
    docs_df = make_df(spark, "documents", [])
    tokenizer_path = str(tokenizer_dir / BYTE_TOKENIZER)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(written[0]), tokenizer_path, 2)
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
