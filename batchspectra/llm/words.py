"""Vectorized whitespace tokenization and word n-gram hashing."""

import numpy as np
import pyarrow as pa

from batchspectra.llm import arrays


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and 0x09 to 0x0D."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words:
    """The words in an array of texts, stored as byte spans. A null text has no words."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = arrays.byte_view(texts)
        in_word = np.pad(~is_space(self.data), 1)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_start = next_in_word > prev_in_word
        is_end = prev_in_word > next_in_word
        is_start[self.byte_offsets] = next_in_word[self.byte_offsets]
        is_end[self.byte_offsets] = prev_in_word[self.byte_offsets]
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero(is_end)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.hash_spans(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        word_bytes = self.data[~is_space(self.data)]
        return arrays.binary_array(
            word_bytes, arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word window within a text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return arrays.parent_indices(n_windows), arrays.ranges(
            self.offsets[:-1], n_windows
        )


def hash_windows(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window ``hashes[i : i + size]``. ``seed`` selects the hash function."""
    multiplier = arrays.mix64(np.array([seed]))[0] | np.uint64(1)
    combined = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for shift in range(size):
        combined *= multiplier
        combined += hashes[shift : shift + len(combined)]
    return arrays.mix64(combined)
