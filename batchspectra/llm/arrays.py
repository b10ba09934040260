"""NumPy helpers for ragged data: many variable-length items in one flat array with offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Entry n keeps the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return each item's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item's elements, returning 0 for empty items. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements in each item."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and every position where any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal elements."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uniformly distributed 64-bit hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A second pass reorders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def find(keys: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Return the index of each probe in the sorted keys, or -1 if not found."""
    if not len(keys):
        return np.full(probes.shape, -1)
    indices = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    return np.where(keys[indices] == probes, indices, -1)


def merge_spans(
    item_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each item's adjacent or overlapping spans. Spans must be sorted by flat position."""
    max_ends = np.maximum.accumulate(ends)
    is_start = run_start_mask(item_ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return item_ids[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_view(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of an Arrow list array, treating nulls as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def build_span_lists(
    item_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_items: int
) -> pa.Array:
    """Group spans into one list of ``(start, end)`` structs per item."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_array(
        spans, lengths_to_offsets(np.bincount(item_ids, minlength=n_items))
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given sorted, disjoint, non-empty spans from the byte strings in ``data``."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return binary_array(data[keep_mask], offsets - removed_before)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the 64-bit word at byte i, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's bytes."""
    words = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(words[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_words = (lengths[long_spans] - 1) // 8
    word_indices = ranges(1, n_tail_words)
    pos = np.repeat(starts[long_spans], n_tail_words) + 8 * word_indices
    tail_words = (
        words[pos]
        & BYTE_MASKS[np.minimum(np.repeat(ends[long_spans], n_tail_words) - pos, 8)]
    )
    hashes[long_spans] += sums(
        mix64(tail_words ^ mix64(word_indices)), lengths_to_offsets(n_tail_words)
    )
    return mix64(hashes)
