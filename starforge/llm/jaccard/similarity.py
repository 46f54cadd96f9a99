"""Word shingling and the Jaccard similarity threshold used to compare texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starforge.llm.blocks import (
    lengths_to_offsets,
    build_byte_class,
    rolling_hashes,
    find_run_offsets,
    hash_words,
)

_WORD_BYTES = build_byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard similarity of their shingle sets is at least `percent`%.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is an n-gram of `words`
    words. A shorter text has a single shingle of all its words, and a text without words has none.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles of a text, for exact comparison."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        word_hashes, word_counts = hash_words(texts, _WORD_BYTES)
        # Zero-pad each text so that a short text still fills one shingle window.
        padded = np.insert(
            word_hashes, np.repeat(np.cumsum(word_counts), self.words), 0
        )
        hashes = rolling_hashes(padded, self.words)
        window_counts = np.maximum(
            word_counts - self.words + 1, np.minimum(word_counts, 1)
        )
        starts = lengths_to_offsets(word_counts + self.words)
        sorted_hashes = (
            np.sort(hashes[start : start + n])
            for start, n in zip(starts, window_counts)
        )
        return [shingles[find_run_offsets(shingles)[:-1]] for shingles in sorted_hashes]

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can be similar to a set of the given size."""
        return 100 * size // self.percent

    def max_distance(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set and a similar set no larger than it."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)
