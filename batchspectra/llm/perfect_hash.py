"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps n known keys one-to-one onto the slots 0 to n - 1. Keys are hashed into small buckets, and each
bucket stores a *pilot*: the seed that maps all its keys to free slots or, for a single-key bucket,
the slot itself. A lookup reads one pilot. The pilots take two bytes per key.
"""

import numpy as np

from batchspectra.llm import arrays

PILOT_DTYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2


def n_buckets(n_keys: int) -> int:
    return n_keys // KEYS_PER_BUCKET + 1


def compute_buckets(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index for each 64-bit key fingerprint."""
    return (arrays.mix64(fingerprints) % n_buckets(n_keys)).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. Unknown keys get an arbitrary valid slot."""
    hashed_slots = (arrays.mix64(fingerprints ^ arrays.mix64(pilots)) % n_keys).astype(
        np.int64
    )
    return np.where(pilots < 0, ~pilots, hashed_slots)


def lookup_slots(
    fingerprints: np.ndarray, all_pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Look up each key's slot using the full pilot table."""
    return compute_slots(
        fingerprints, all_pilots[compute_buckets(fingerprints, n_keys)], n_keys
    )


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct keys. Buckets are batched by size and searched largest first."""
    n_keys = len(fingerprints)
    if not arrays.run_start_mask(np.sort(fingerprints)).all():
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = compute_buckets(fingerprints, n_keys)
    sizes = np.bincount(buckets, minlength=n_buckets(n_keys))
    keys_by_bucket = fingerprints[np.argsort(buckets)]
    offsets = arrays.lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(sizes == size)
        while len(pending_buckets):
            bucket_keys = keys_by_bucket[
                offsets[pending_buckets, None] + np.arange(size)
            ]
            slots = compute_slots(bucket_keys, pilots[pending_buckets, None], n_keys)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (is_first_occurrence & ~is_occupied[slots]).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            pending_buckets = pending_buckets[~is_collision_free]
            pilots[pending_buckets] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
