"""Suffix array and longest common prefix (LCP) construction for a single shard.

Induced sorting (SA-IS) follows Nong, Zhang and Chan (2009), and the permuted LCP array follows
Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from batchspectra.llm import arrays

_PENDING = -1
# Each induction step processes a bounded batch of already filled slots. When only a few are
# filled, as in a run of one symbol, a scalar loop is faster than a vectorised step.
_MOST_SLOTS = 1 << 14
_FEWEST_SLOTS = 48
_LOOPED_SLOTS = 192


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a non-negative integer array in lexicographic order."""
    text = text.astype(np.int32)
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] > is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    buckets = _SuffixBuckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts them by LMS substring.
    initial_order = buckets.induce(lms_starts)
    if len(lms_starts) < 2:
        return initial_order
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    ranks = _rank_lms_substrings(text, lms_starts, lms_order)
    has_unique_ranks = ranks.max() == len(ranks) - 1
    return buckets.induce(
        lms_starts[lms_order if has_unique_ranks else build_suffix_array(ranks)]
    )


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix.

    The last suffix is L-type because it is larger than the empty suffix.
    """
    run_offsets = arrays.run_offsets(text)
    symbols = text[run_offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(run_offsets))


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted order."""
    # The last substring reaches the end of the text, so it is always unique.
    starts = lms_starts[order]
    lengths = np.append(np.diff(lms_starts) + 1, 0)[order]
    is_new_rank = arrays.run_start_mask(lengths, text[starts])
    tied, depth = np.flatnonzero(~is_new_rank), 1
    while len(tied):
        differs = text[starts[tied] + depth] != text[starts[tied - 1] + depth]
        is_new_rank[tied[differs]] = True
        depth += 1
        tied = tied[~differs & (lengths[tied] > depth)]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


class _SuffixBuckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
        self.bounds = arrays.lengths_to_offsets(sizes)[::2]
        self.holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # Bucket of each suffix's predecessor if it is L-type or S-type respectively, otherwise -1.
        self.larger_before = np.append(np.int32(-1), np.where(is_s_type, -1, text)[:-1])
        self.smaller_before = np.append(
            np.int32(-1), np.where(is_s_type, text, -1)[:-1]
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Insert the seeds at their bucket tails and induce the order of all other suffixes."""
        n = len(self.text)
        # Suffix 0 induces nothing, so it is the placeholder for slots the first scan must skip.
        slots = np.where(self.holds_smaller, np.int32(0), np.int32(_PENDING))
        _insert_at_bucket_heads(
            slots[::-1], n - self.bounds[1:], seeds[::-1], self.text[seeds[::-1]]
        )
        heads = self.bounds[:-1].copy()
        # The empty suffix has no slot, but sorts first and induces the last suffix.
        _insert_at_bucket_heads(slots, heads, np.array([n - 1]), self.text[-1:])
        _scan(slots, heads, self.larger_before)
        slots = np.where(self.holds_smaller, np.int32(_PENDING), slots)[::-1].copy()
        _scan(slots, n - self.bounds[1:], self.smaller_before)
        return slots[::-1]


def _insert_at_bucket_heads(
    slots: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
):
    """Insert suffixes at their bucket heads, preserving input order, and advance the heads."""
    indices = np.arange(len(suffixes))
    sort_keys = buckets.astype(np.int64) << 32 | indices
    sort_keys.sort()
    buckets = sort_keys >> 32
    targets = (
        heads[buckets]
        + indices
        - np.maximum.accumulate(indices * arrays.run_start_mask(buckets))
    )
    slots[targets] = suffixes[sort_keys & 0xFFFFFFFF]
    np.add.at(heads, buckets, 1)


def _scan(
    slots: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Run one induction pass, appending each suffix's predecessor to the predecessor's bucket."""
    slot_view, head_view, predecessor_view = map(
        memoryview, (slots, heads, predecessor_buckets)
    )
    position, lookahead = 0, _MOST_SLOTS
    while position < len(slots):
        window = slots[position : position + lookahead]
        min_index = int(window.argmin())
        batch_size = min_index if window[min_index] == _PENDING else len(window)
        if batch_size >= _FEWEST_SLOTS:
            buckets = predecessor_buckets.take(window[:batch_size])
            inducing = (buckets >= 0).nonzero()[0]
            _insert_at_bucket_heads(
                slots, heads, window[inducing] - 1, buckets[inducing]
            )
        else:
            batch_size = _LOOPED_SLOTS
            for suffix in slot_view[position : position + batch_size]:
                bucket = predecessor_view[suffix]
                if bucket >= 0:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
        position += batch_size
        lookahead = min(8 * batch_size, _MOST_SLOTS)


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length in bytes with its sorted predecessor, in text order.

    Only irreducible positions are compared. At any other position, the LCP is one less than at
    the previous text position.
    """
    n = len(data)
    previous = np.empty(n, np.int32)
    previous[suffixes] = np.append(np.int32(n), suffixes)[:-1]
    is_reducible = (
        (previous > 0) & (previous < n) & (np.roll(data, 1) == data[previous - 1])
    )
    is_reducible[:1] = False

    words = arrays.sliding_uint64_view(data)
    match_ends = np.zeros(n, np.int32)
    starts = np.flatnonzero(~is_reducible)
    current_pos = starts
    previous_pos = previous[starts]
    while len(starts):
        diff_bits = words[current_pos] ^ words[previous_pos]
        n_equal = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_equal = np.minimum(n_equal, n - np.maximum(current_pos, previous_pos))
        match_ends[starts] = current_pos + n_equal
        active = np.flatnonzero(n_equal == 8)
        starts = starts[active]
        current_pos = current_pos[active] + 8
        previous_pos = previous_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(n, dtype=np.int32)
