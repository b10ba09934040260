"""Word-level tokenization cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np

from batchspectra.llm import arrays

# The cache uses 16 bytes per slot for the hash table, plus another 16 for token ids.
N_SLOTS = 1 << 21
_WORDS_PER_SLOT, _IDS_PER_SLOT = 0.65, 4


def pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16, with the first as the high byte."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class WordCache:
    """An open-addressing hash table that maps words to token ids.

    Inserts stop once it is full. There is no eviction, since frequent words tend to appear early.
    Keys are 64-bit hashes, so a new word collides with a cached one with probability 1e-13.
    """

    def __init__(self):
        self.keys = np.zeros(N_SLOTS, np.uint64)
        self.starts, self.lengths = np.zeros((2, N_SLOTS), np.int32)
        self.ids = np.zeros(_IDS_PER_SLOT * N_SLOTS, np.int32)
        self.n_words = self.n_ids = 0

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        encode_words: Callable,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return their token ids and offsets.

        ``split_mask`` marks the byte pairs (see ``pack_byte_pairs``) that no token can span.
        ``encode_words`` takes uncached words and returns their concatenated int32 ids and offsets.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        keys = np.maximum(arrays.hash_spans(data, boundaries[:-1], boundaries[1:]), 1)
        slots = self._probe(keys)
        starts = self.starts[slots]
        lengths = self.lengths[slots]

        misses = np.flatnonzero(self.keys[slots] == 0)
        if len(misses):
            _, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            text = data.tobytes()
            spans = zip(
                boundaries[unique_misses].tolist(),
                boundaries[unique_misses + 1].tolist(),
            )
            encoded = encode_words(
                [text[start:end].decode(errors="replace") for start, end in spans]
            )
            id_offsets = self._add(keys[unique_misses], slots[unique_misses], *encoded)
            starts[misses], lengths[misses] = (
                id_offsets[inverse],
                np.diff(id_offsets)[inverse],
            )
        ids = self.ids[arrays.ranges(starts, lengths)]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by quadratic probing, or the first empty slot if it is absent."""
        slots = (keys % len(self.keys)).view(np.int64)
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != 0))
        step = 1
        while len(pending):
            slots[pending] = (slots[pending] + step) % len(self.keys)
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != 0)]
            step = step + 1
        return slots

    def _add(self, keys, slots, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append ids to the buffer and return their offsets. Cache the words only if they fit."""
        id_offsets = self.n_ids + offsets
        if id_offsets[-1] > len(self.ids):
            self.ids = np.pad(self.ids, (0, len(ids)))
        self.ids[self.n_ids : id_offsets[-1]] = ids
        required_slots = max(
            (self.n_words + len(keys)) / _WORDS_PER_SLOT, id_offsets[-1] / _IDS_PER_SLOT
        )
        if required_slots <= len(self.keys):
            # If new words collide on a slot, insert the first. The rest are retried when next seen.
            slots, inserted = np.unique(slots, return_index=True)
            self.n_words, self.n_ids = self.n_words + len(slots), id_offsets[-1]
            self.starts[slots], self.lengths[slots] = (
                id_offsets[inserted],
                np.diff(id_offsets)[inserted],
            )
            self.keys[slots] = keys[inserted]
        return id_offsets
