"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Leaf i stores `rank * size + i` for the pair of active tokens starting at byte i, and each internal
node stores the minimum of its children, so the root identifies the leftmost lowest-rank pair. A
merge updates three leaves: those of the merged token, the removed right token and the previous
active token. Merging a piece of n bytes therefore takes O(n log n) in the worst case.
"""

from collections.abc import Sequence

import numpy as np

from paymart.llm.arrays import sizes_to_offsets, segment_sums

# Minimum number of pieces with the same padded size required to use the vectorised merge.
_MIN_VECTORISED_PIECES = 16


class MergeRanks:
    """Maps adjacent token pairs to merged tokens. `none` is the sentinel for no token or merge."""

    def __init__(self, tokens: Sequence[bytes]):
        token_ids = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in token_ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.none = len(tokens)
        self.of_byte = np.array([token_ids[bytes([byte])] for byte in range(256)])
        merges = [
            (self._key(token_ids[token[:split]], token_ids[token[split:]]), rank)
            for token, rank in token_ids.items()
            for split in range(1, len(token))
            if token[:split] in token_ids and token[split:] in token_ids
        ]
        sentinel = self._key(self.none, self.none), self.none
        self._keys, self._ranks = np.array([*sorted(merges), sentinel]).T.copy()

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], self.none)

    def of_pair(self, left: int, right: int) -> int:
        key = self._key(left, right)
        idx = self._keys.searchsorted(key)
        return int(self._ranks[idx]) if self._keys[idx] == key else self.none

    def _key(self, left, right):
        return left * (self.none + 1) + right


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, vocab_ids: np.ndarray, ranks: MergeRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to each piece and return the token ids with per-piece offsets.

    `vocab_ids` holds the token id of each piece that is already in the vocabulary and needs no
    merging, and -1 for all other pieces.
    """
    tokens = np.full(len(data), ranks.none, np.int32)
    starts, lengths = offsets[:-1], np.diff(offsets)
    tokens[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
    padded_sizes = 2 ** np.ceil(np.log2(lengths.clip(2))).astype(np.int64)
    for size in np.unique(padded_sizes[vocab_ids < 0]):
        piece_indices = np.flatnonzero((padded_sizes == size) & (vocab_ids < 0))
        data_mask = np.arange(size + 1) < lengths[piece_indices, None]
        positions = (starts[piece_indices, None] + np.arange(size + 1))[data_mask]
        rows = np.full(data_mask.shape, ranks.none)
        rows[data_mask] = ranks.of_byte[data[positions]]
        trees = _build_trees(rows, ranks)
        if len(rows) >= _MIN_VECTORISED_PIECES:
            _merge_vectorised(rows, trees, ranks)
        else:
            rows[:] = [
                _merge_piece(*piece, ranks)
                for piece in zip(rows.tolist(), trees.tolist())
            ]
        tokens[positions] = rows[data_mask]
    is_active = tokens != ranks.none
    return tokens[is_active], sizes_to_offsets(segment_sums(is_active, offsets))


def _build_trees(rows: np.ndarray, ranks: MergeRanks) -> np.ndarray:
    """Build one segment tree per row. Node 1 is the root, and node i has children 2i and 2i + 1."""
    size = rows.shape[1] - 1
    trees = np.zeros((len(rows), 2 * size), np.int64)
    trees[:, size:] = ranks.of_pairs(rows[:, :-1], rows[:, 1:]) * size + np.arange(size)
    while size > 1:
        children = trees[:, size : 2 * size]
        trees[:, size // 2 : size] = np.minimum(children[:, ::2], children[:, 1::2])
        size //= 2
    return trees


def _merge_piece(tokens: list[int], tree: list[int], ranks: MergeRanks) -> list[int]:
    """Merge a single piece, storing each token at its first byte position and `none` elsewhere."""
    size = len(tokens) - 1
    successors = list(range(1, size + 2))
    predecessors = list(range(-1, size))

    def update_tree(pos: int, rank: int) -> None:
        node, min_value = size + pos, rank * size + pos
        while node and tree[node] != min_value:
            tree[node] = min_value
            node, min_value = node >> 1, min(min_value, tree[node ^ 1])

    while tree[1] < ranks.none * size:
        rank, pos = divmod(tree[1], size)
        prev_pos = predecessors[pos]
        removed_pos = successors[pos]
        next_pos = successors[removed_pos]
        tokens[pos], tokens[removed_pos] = rank, ranks.none
        successors[pos], predecessors[next_pos] = next_pos, pos
        update_tree(removed_pos, ranks.none)
        update_tree(pos, ranks.of_pair(rank, tokens[next_pos]))
        if prev_pos >= 0:
            update_tree(prev_pos, ranks.of_pair(tokens[prev_pos], rank))
    return tokens


def _merge_vectorised(tokens: np.ndarray, trees: np.ndarray, ranks: MergeRanks) -> None:
    """Merge rows in place like `_merge_piece`, applying one merge per unfinished row each step."""
    num_rows, size = len(tokens), tokens.shape[1] - 1
    successors = np.tile(np.arange(1, size + 2, dtype=np.int32), (num_rows, 1))
    predecessors = successors - 2
    flat_trees = trees.reshape(-1)

    def update_trees(
        rows: np.ndarray, positions: np.ndarray, new_ranks: np.ndarray | int
    ) -> None:
        tree_offsets = rows * 2 * size
        nodes = size + positions
        min_values = new_ranks * size + positions
        for _ in range(size.bit_length()):
            flat_indices = tree_offsets + nodes
            flat_trees[flat_indices] = min_values
            nodes = nodes >> 1
            min_values = np.minimum(min_values, flat_trees[flat_indices ^ 1])

    rows = np.arange(num_rows)
    while len(rows := rows[trees[rows, 1] < ranks.none * size]):
        rank, pos = np.divmod(trees[rows, 1], size)
        prev_pos = predecessors[rows, pos]
        removed_pos = successors[rows, pos].astype(np.int64)
        next_pos = successors[rows, removed_pos]
        tokens[rows, pos], tokens[rows, removed_pos] = rank, ranks.none
        successors[rows, pos], predecessors[rows, next_pos] = next_pos, pos
        update_trees(rows, removed_pos, ranks.none)
        update_trees(rows, pos, ranks.of_pairs(rank, tokens[rows, next_pos]))
        has_prev = prev_pos >= 0
        prev_tokens = tokens[rows[has_prev], prev_pos[has_prev]]
        update_trees(
            rows[has_prev],
            prev_pos[has_prev],
            ranks.of_pairs(prev_tokens, rank[has_prev]),
        )
