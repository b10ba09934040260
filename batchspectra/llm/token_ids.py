"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import batched, chain
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from batchspectra.llm import arrays
from batchspectra.llm.word_cache import WordCache, pack_byte_pairs

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_WORDS_PER_CHUNK = 4096


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    With a plain byte-level tokenizer, tokens never extend from a visible character into whitespace
    or from a letter into punctuation, so each distinct word is encoded once and cached. Other
    tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark runs one task per core, so the library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        is_boundary = np.zeros((256, 256), bool)
        if _is_plain_byte_level(json.loads(tokenizer_json)):
            is_boundary[0x21:, list(whitespace.encode())] = True
            is_boundary[
                np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))
            ] = True
        self.divides = is_boundary.ravel()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            self.divides[
                pack_byte_pairs(np.frombuffer(token.content.encode(), np.uint8))
            ] = False
        self.cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null texts produce no tokens."""
        data, offsets = arrays.byte_view(texts)
        is_boundary = self.divides.take(pack_byte_pairs(data))
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data[1:-1] >= 0x80))
        is_boundary[
            after_multibyte[np.isin(data[after_multibyte], _UNICODE_SPACE_BYTES)] + 1
        ] = False
        return self.cache.encode(data, offsets, is_boundary, self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for chunk in batched(words, _WORDS_PER_CHUNK)
            for encoding in self.tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
        ]
        return np.fromiter(chain(*ids), np.int32), arrays.lengths_to_offsets(
            list(map(len, ids))
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    context_sensitive_flags = (
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(context_sensitive_flags)
    )
