"""Batched Viterbi segmentation of words into SentencePiece pieces.

Words of equal length are processed together, one character at a time. At each position, the hashes
of all substrings ending there are looked up in the sorted piece hashes, and the highest-scoring
match gives each word's best score and backpointer.

A unigram model scores a path by its pieces' log probabilities. BPE scores are only merge ranks, so
their sum is meaningless. For BPE, a transition instead scores 0 if merging would preserve the
boundary between the piece and its predecessor, and minus infinity otherwise. Exactly one path has a
finite score, and it is the standard BPE segmentation (Berglund and van der Merwe, 2023).
"""

from itertools import pairwise

import numpy as np

from batchspectra.llm import arrays
from batchspectra.llm.piece_model import Algorithm, PieceType, PieceModel

UNKNOWN = -1
# SentencePiece unigram models score an unknown character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offsets of each text."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return chars.astype(np.uint64), arrays.lengths_to_offsets(list(map(len, texts)))


def _extend_hashes(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Update each string's hash with one more character. The empty string has hash 0."""
    return arrays.mix64(hashes + chars)


def _pack_adjacent_pairs(chars: np.ndarray) -> np.ndarray:
    return chars[:-1] << 32 | chars[1:]


class Segmenter:
    """A Viterbi segmenter with precomputed lookup tables for one model."""

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(PieceType.NORMAL)
        ids = np.array(list(vocab.values()))
        chars, offsets = code_points(list(vocab))
        lengths = np.diff(offsets)
        self.longest = int(lengths.max())
        self.joinable = np.unique(
            np.delete(_pack_adjacent_pairs(chars), offsets[1:-1] - 1)
        )

        hashes = np.zeros(len(ids), np.uint64)
        for position in range(self.longest):
            active = np.flatnonzero(lengths > position)
            hashes[active] = _extend_hashes(
                hashes[active], chars[offsets[active] + position]
            )
        order = np.argsort(hashes)
        self.keys = hashes[order]
        self.key_ids = np.append(ids[order], UNKNOWN)

        scores = np.array(model.scores)
        self.scores = np.append(scores, scores[ids].min() - UNKNOWN_PENALTY)
        self.merges = (
            _MergeTable(vocab, model.scores)
            if model.algorithm == Algorithm.BPE
            else None
        )

    def segment(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all words' piece ids in order, and the position of each piece's last character.

        Words are first split between characters that are never adjacent in any piece. This does not
        affect the result, and speeds up scripts that are written without spaces.
        """
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = arrays.find(self.joinable, _pack_adjacent_pairs(chars)) < 0
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        by_length = np.argsort(np.diff(boundaries), kind="stable")
        starts = boundaries[by_length]
        lengths = np.diff(boundaries)[by_length]

        pieces = np.empty(len(chars), np.int32)
        is_end = np.zeros(len(chars), bool)
        for run_start, run_end in pairwise(arrays.run_offsets(lengths)):
            positions = starts[run_start:run_end, None] + np.arange(lengths[run_start])
            pieces[positions], backpointers = self._search(chars[positions])
            is_end[positions] = _backtrack(backpointers)
        return pieces[is_end], np.flatnonzero(is_end)

    def _search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best piece ending at each position of equal-length words, and its length."""
        n_words, length = words.shape
        all_rows = np.arange(n_words)
        best_scores = np.zeros((n_words, length + 1))
        pieces = np.full((n_words, length + 1), UNKNOWN)
        backpointers = np.zeros((n_words, length), np.int64)
        # Column k holds the hash of the last k characters.
        hashes = np.zeros((n_words, self.longest + 1), np.uint64)
        for end in range(length):
            max_len = min(end + 1, self.longest)
            hashes[:, 1 : max_len + 1] = _extend_hashes(
                hashes[:, :max_len], words[:, end, None]
            )
            candidates = self.key_ids[
                arrays.find(self.keys, hashes[:, 1 : max_len + 1])
            ]
            is_transition = candidates != UNKNOWN
            is_transition[:, 0] = True
            rows, lookback = is_transition.nonzero()

            path_scores = np.full(candidates.shape, -np.inf)
            step_scores = self._step_scores(
                pieces[rows, end - lookback], candidates[rows, lookback]
            )
            path_scores[rows, lookback] = (
                best_scores[rows, end - lookback] + step_scores
            )
            # Break ties in favour of the longer piece.
            best_cols = max_len - 1 - path_scores[:, ::-1].argmax(axis=1)
            best_scores[:, end + 1] = path_scores[all_rows, best_cols]
            pieces[:, end + 1], backpointers[:, end] = (
                candidates[all_rows, best_cols],
                best_cols + 1,
            )
        return pieces[:, 1:], backpointers

    def _step_scores(
        self, previous_pieces: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        if self.merges is None:
            return self.scores[pieces]
        return np.where(self.merges.stay_apart(previous_pieces, pieces), 0.0, -np.inf)


def _backtrack(backpointers: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that end a piece on each word's best path."""
    is_end = np.zeros(backpointers.shape, bool)
    rows = np.arange(len(backpointers))
    ends = np.full(len(rows), backpointers.shape[1] - 1)
    while len(rows):
        is_end[rows, ends] = True
        ends = ends - backpointers[rows, ends]
        rows, ends = rows[ends >= 0], ends[ends >= 0]
    return is_end


class _MergeTable:
    """The merge that produces each BPE piece: its left part, right part and rank."""

    def __init__(self, vocab: dict[str, int], scores: list[float]):
        # The extra last entry represents UNKNOWN, which is treated as a single character.
        self.width = len(scores) + 1
        self.ranks = np.full(self.width, -np.inf)
        self.lefts, self.rights = np.zeros((2, self.width), np.int64)
        self.is_reachable = np.ones(self.width, bool)
        rank_by_pair = {}
        for text, piece_id in vocab.items():
            for i in range(1, len(text)):
                if text[:i] in vocab and text[i:] in vocab:
                    rank_by_pair[vocab[text[:i]] * self.width + vocab[text[i:]]] = (
                        -scores[piece_id]
                    )
            parts = _find_final_merge_parts(text, vocab, scores)
            self.is_reachable[piece_id] = len(parts) <= 2
            if len(parts) == 2:
                self.ranks[piece_id] = -scores[piece_id]
                self.lefts[piece_id], self.rights[piece_id] = (
                    vocab[part] for part in parts
                )
        self.pairs = np.array(sorted(rank_by_pair), np.int64)
        self.pair_ranks = np.array(
            [*map(rank_by_pair.get, self.pairs.tolist()), np.inf]
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as the same two pieces.

        The merges that built the pieces are undone in reverse order. A pair fails if a merge across
        the boundary ever precedes the merges that consumed its two symbols. The leftmost wins ties.
        """
        is_valid_pair = self.is_reachable[right]
        active = np.flatnonzero(is_valid_pair & (left != UNKNOWN) & (right != UNKNOWN))
        left, right = left[active], right[active]
        left_limit = right_limit = np.full(len(active), np.inf)
        while len(active):
            boundary_rank = self.pair_ranks[
                arrays.find(self.pairs, left * self.width + right)
            ]
            is_merged = (boundary_rank < left_limit) & (boundary_rank <= right_limit)
            is_valid_pair[active[is_merged]] = False

            left_rank = self.ranks[left]
            right_rank = self.ranks[right]
            still_active = ~is_merged & (np.maximum(left_rank, right_rank) > -np.inf)
            undo_left = left_rank > right_rank
            active = active[still_active]
            left = np.where(undo_left, self.rights[left], left)[still_active]
            right = np.where(undo_left, right, self.lefts[right])[still_active]
            left_limit = np.where(undo_left, left_rank, left_limit)[still_active]
            right_limit = np.where(undo_left, right_limit, right_rank)[still_active]
        return is_valid_pair


def _find_final_merge_parts(
    text: str, vocab: dict[str, int], scores: list[float]
) -> list[str]:
    """Merge a piece's characters, best score first, until two parts are left or none can merge."""
    parts = list(text)
    while len(parts) > 2:
        merged_ids = (vocab.get(left + right) for left, right in pairwise(parts))
        candidates = [
            (-scores[piece_id], i)
            for i, piece_id in enumerate(merged_ids)
            if piece_id is not None
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts
