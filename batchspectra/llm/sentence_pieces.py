"""Encode text as SentencePiece token ids, and decode ids back to text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from batchspectra.llm import arrays
from batchspectra.llm.piece_model import PieceType, PieceModel
from batchspectra.llm.tasks import map_rows, cache_per_worker
from batchspectra.llm.viterbi import UNKNOWN, Segmenter, code_points
from batchspectra.llm.word_cache import WordCache, pack_byte_pairs
from batchspectra.sources.files import Location

# How SentencePiece represents a space within pieces, and an unknown piece in decoded text.
SPACE_MARK = "\u2581"
UNKNOWN_TEXT = " \u2047 "

# Encoding needs about 50 times the input size in working memory, so keep slices small.
_SLICE_BYTES = 512 << 10


def encode_pieces(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text``, returning the ``keep`` columns, ``ids``, ``n_tokens`` and ``round_trip``.

    The ids match the model's output for both unigram and BPE models, without BOS or EOS ids.
    ``round_trip`` is true if they decode to exactly the input. It is false if normalization changes
    the text, a character is out of vocabulary, or the text contains U+2581 (treated as a space).

    Each row is encoded independently, in full and without a shuffle, so duplicate rows and null ids
    pass through. A null text is treated as empty and has no ids. Empty input produces an empty
    result.
    """
    get_codec = _broadcast_codec(docs, model_path)

    def encode(texts: pa.Array) -> tuple:
        ids, offsets = get_codec().encode(texts)
        round_trips = pc.equal(get_codec().decode(ids, offsets), texts.fill_null(""))
        return arrays.list_array(ids, offsets), np.diff(offsets), round_trips

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return map_rows(docs, ["text"], encode, schema, keep, _SLICE_BYTES)


def decode_pieces(
    df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and ``text``.

    Control ids produce no text. Null and out-of-vocabulary ids are treated as the unknown piece,
    and invalid UTF-8 bytes become U+FFFD. A null list decodes to an empty string.
    """
    get_codec = _broadcast_codec(df, model_path)

    def decode(id_lists: pa.Array) -> tuple[pa.Array]:
        ids, offsets = arrays.list_view(id_lists)
        return (get_codec().decode(ids.fill_null(UNKNOWN).to_numpy(), offsets),)

    return map_rows(df, ["ids"], decode, "text string", keep)


def _broadcast_codec(df: DataFrame, model_path: str):
    serialized = Location(df.sparkSession, model_path).read_bytes()
    return cache_per_worker(df.sparkSession, PieceCodec, serialized)


class PieceCodec:
    """Encoder and decoder for one model. Only normalization is delegated to ``sentencepiece``."""

    def __init__(self, serialized: bytes):
        model = PieceModel.parse(serialized)
        self.normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self.trims_spaces = self.normalize(" a") == self.normalize("a")
        self.drops_space = self.trims_spaces or self.normalize("a").startswith(
            SPACE_MARK
        )
        self.space_id = model.ids_of(PieceType.NORMAL).get(SPACE_MARK)
        self.segmenter = Segmenter(model)
        self.cache = WordCache()
        # Text can be split at any character boundary whose surrounding byte pair is in no piece.
        data, offsets = arrays.byte_view(
            pa.array(model.ids_of(PieceType.NORMAL).keys(), pa.string())
        )
        self.divides = np.arange(1 << 16) & 0xC0 != 0x80
        self.divides[np.delete(pack_byte_pairs(data), offsets[1:-1] - 1)] = False
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)
        byte_ids = model.ids_of(PieceType.BYTE)
        self.byte_ids = np.array(
            [byte_ids[text] for text in sorted(byte_ids)], np.int32
        )
        self.spellings = pa.array(
            map(_piece_to_bytes, model.texts, model.kinds), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        data, offsets = arrays.byte_view(
            pa.array(map(self.normalize, raw), pa.large_binary())
        )
        split_mask = self.divides.take(pack_byte_pairs(data))
        ids, offsets = self.cache.encode(data, offsets, split_mask, self._encode_words)
        if len(self.byte_ids):
            return ids, offsets
        # Without byte fallback, collapse each run of unknown characters into one unknown piece.
        keep_mask = np.append(
            arrays.run_start_mask(ids) | (ids != self.unknown_id), True
        )
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], arrays.lengths_to_offsets(keep_mask)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets`` into a string."""
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown_id)
        data, byte_offsets = arrays.byte_view(self.spellings.take(ids))
        # Strip the first piece's space prefix. If the model trims whitespace, also strip it from
        # each piece that follows a leading space-only piece.
        n_dropped = np.full(len(offsets) - 1, int(self.drops_space))
        if self.trims_spaces:
            non_space = np.append(np.flatnonzero(ids != self.space_id), len(ids))
            n_dropped += (
                non_space[np.searchsorted(non_space, offsets[:-1])] - offsets[:-1]
            )
        unstripped = zip(
            arrays.binary_array(data, byte_offsets[offsets]).to_pylist(), n_dropped
        )
        texts = (text[:n].lstrip(b" ") + text[n:] for text, n in unstripped)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, using byte fallback for unknown characters if the model supports it."""
        codes, offsets = code_points(words)
        pieces, ends = self.segmenter.segment(codes, offsets)
        is_unknown = pieces == UNKNOWN
        n_ids = np.ones(len(pieces), np.int64)
        fallback = self.unknown_id
        if len(self.byte_ids):
            characters = [
                chr(code).encode() for code in codes[ends[is_unknown]].tolist()
            ]
            n_ids[is_unknown] = list(map(len, characters))
            fallback = self.byte_ids[np.frombuffer(b"".join(characters), np.uint8)]
        ids = np.repeat(pieces, n_ids)
        ids[ids == UNKNOWN] = fallback
        return ids, arrays.lengths_to_offsets(n_ids)[np.searchsorted(ends, offsets)]


def _piece_to_bytes(text: str, kind: PieceType) -> bytes:
    if kind == PieceType.BYTE:
        return bytes([int(text.strip("<>"), 16)])
    surface_form = {PieceType.CONTROL: "", PieceType.UNKNOWN: UNKNOWN_TEXT}.get(
        kind, text
    )
    return surface_form.replace(SPACE_MARK, " ").encode()
