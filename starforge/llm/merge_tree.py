"""Apply byte-pair encoding (BPE) merges using a segment tree over adjacent pair ranks.

Each leaf packs the rank of the pair starting at its position (high bits) with that position (low
bits). Each internal node stores the minimum of its children, so a word's root is its leftmost
lowest-rank pair. A merge updates three leaves, and each update propagates to the root in
O(log(length)) steps.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from starforge.llm.blocks import lengths_to_offsets, to_bytes_list, pack_binary

TOKEN_ID_DTYPE = np.dtype("<u4")

_EMPTY = -1
_NO_PAIR = np.iinfo(np.int64).max
_POSITION_MASK = (1 << 32) - 1
# Below this many active words, the overhead of vectorization outweighs the speedup.
_SMALL_BATCH_WORDS = 16


class MergeTable:
    """A vocabulary's BPE merge rules, mapping token id pairs to merged ids in rank order."""

    def __init__(self, byte_ids: Sequence[int], merges: Mapping[tuple[int, int], int]):
        self.byte_ids = np.array(byte_ids, np.int64)
        self.merged_ids = np.array(list(merges.values()), np.int64)
        self.ranks = {
            left << 32 | right: rank for rank, (left, right) in enumerate(merges)
        }
        self.ranked_pairs = pd.Index(list(self.ranks), dtype=np.int64)

    def encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed token ids after applying all possible merges."""
        words_by_height = defaultdict(list)
        for word in words:
            words_by_height[len(word).bit_length()].append(word)
        encoded = {}
        for height, word_batch in words_by_height.items():
            encoded.update(
                zip(word_batch, _MergeForest(self, word_batch, height).merge_all())
            )
        return encoded


class _MergeForest:
    """Equal-height segment trees, one per word, stored level by level in shared arrays.

    Each word is padded with at least one empty position so that no pair spans two words.
    """

    def __init__(self, table: MergeTable, words: Sequence[bytes], height: int):
        self._table = table
        self._grid = np.full((len(words), 1 << height), _EMPTY)
        byte_mask = (
            np.arange(1 << height) < np.array([len(word) for word in words])[:, None]
        )
        self._grid[byte_mask] = table.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self._symbols = self._grid.ravel()
        positions = np.arange(self._grid.size)
        self._before = np.roll(positions, 1)
        self._after = np.roll(positions, -1)
        self._levels = [self._leaves(positions)]
        for _ in range(height):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def merge_all(self) -> list[bytes]:
        """Merge until no mergeable pairs remain and return each word's packed token ids."""
        roots = self._levels[-1]
        while (
            len(active_words := np.flatnonzero(roots != _NO_PAIR)) >= _SMALL_BATCH_WORDS
        ):
            self._merge_once_each(roots[active_words])
        for word_idx in active_words.tolist():
            self._finish(word_idx)
        token_mask = self._grid != _EMPTY
        return to_bytes_list(
            pack_binary(
                self._grid[token_mask].astype(TOKEN_ID_DTYPE),
                lengths_to_offsets(token_mask.sum(axis=1)),
            )
        )

    def _leaves(self, positions: np.ndarray) -> np.ndarray:
        pairs = self._symbols[positions] << 32 | self._symbols[self._after[positions]]
        ranks = self._table.ranked_pairs.get_indexer(pairs)
        return np.where(ranks < 0, _NO_PAIR, ranks << 32 | positions)

    def _merge_once_each(self, roots: np.ndarray) -> None:
        """Apply the lowest-rank merge for each of `roots` in one vectorized step."""
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        left = roots & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = self._table.merged_ids[roots >> 32], _EMPTY
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        nodes = np.concatenate([prev_pos[left], left, right])
        self._levels[0][nodes] = self._leaves(nodes)
        for children, parents in pairwise(self._levels):
            child_min = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = child_min

    def _finish(self, word_idx: int) -> None:
        """Apply all remaining merges to one word, which may be as long as an entire document."""
        symbols, prev_pos, next_pos = map(
            memoryview, (self._symbols, self._before, self._after)
        )
        levels = [memoryview(level) for level in self._levels]
        ranks = self._table.ranks
        merged_ids = memoryview(self._table.merged_ids)
        while (root := levels[-1][word_idx]) != _NO_PAIR:
            left = root & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = merged_ids[root >> 32], _EMPTY
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for node in (prev_pos[left], right, left):
                rank = ranks.get(symbols[node] << 32 | symbols[next_pos[node]])
                levels[0][node] = _NO_PAIR if rank is None else rank << 32 | node
                for children, parents in pairwise(levels):
                    child_min = min(children[node], children[node ^ 1])
                    node >>= 1
                    if parents[node] == child_min:
                        break
                    parents[node] = child_min
