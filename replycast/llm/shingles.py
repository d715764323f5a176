"""Word shingles and prefix-filter signatures. Similar shingle sets are guaranteed to share a signature.

Signatures follow the partitioned k-wise scheme of Wang et al., "Local similarity search for unstructured text"
(2016). Each set is sorted by ascending shingle frequency. Within its prefix, each rare shingle is a signature on its
own. Frequent shingles are partitioned into classes, and only k-combinations within a class are signatures. Two sets
can share k - 1 shingles per class without sharing a signature, so the prefix is extended to compensate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import split_words

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Shingles with a document frequency above ``rare_documents`` are frequent and are indexed ``combination`` at a time.
    These two settings affect performance only, not which texts match.
    """

    threshold: Fraction = Fraction(3, 4)
    width: int = 5
    rare_documents: int = 50
    combination: int = 2

    def __post_init__(self):
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.rare_documents, self.combination) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the other settings at least 1."
            )

    def hashed_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        vocabulary, words = split_words(pc.ascii_lower(texts))
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(False)
        padded = words.with_values(
            np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
                words.values
            ]
        )
        for _ in range(self.width - 1):
            padded = padded.followed_by(0)
        hashes = np.zeros(len(padded.values), np.uint64)
        for offset in range(self.width):
            hashes = _mix_hashes(hashes, np.roll(padded.values, -offset))
        counts = np.maximum(words.lengths - self.width + 1, words.lengths > 0)
        rows = [
            np.sort(row[:count])
            for row, count in zip(padded.with_values(hashes), counts, strict=True)
        ]
        shingles = RaggedArray.from_lengths(np.concatenate(rows), counts)
        is_first = shingles.values != np.roll(shingles.values, 1)
        is_first[shingles.offsets[:-1][counts > 0]] = True
        return shingles.filter(is_first)

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether two texts meet the Jaccard threshold on their unhashed shingles. Both must contain words."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        overlap = len(left_shingles & right_shingles)
        return overlap >= self.threshold * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    def could_link(self, sizes: np.ndarray, shared_counts: np.ndarray) -> np.ndarray:
        """Return whether each set shares enough shingles with other documents to be a match candidate."""
        return (sizes > 0) & (
            shared_counts * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )

    def signatures(
        self, shingles: np.ndarray, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures, each with the largest set size that can match if no earlier one is shared."""
        order = np.lexsort((shingles, frequencies))
        shingles, frequencies, size = shingles[order], frequencies[order], len(shingles)
        min_size = math.ceil(self.threshold * size)
        unique_end, rare_end = np.searchsorted(
            frequencies, [1, self.rare_documents], "right"
        )

        max_sizes = self._reach(size, np.arange(unique_end, rare_end))
        parts = [
            (
                shingles[unique_end:rare_end][max_sizes >= min_size],
                max_sizes[max_sizes >= min_size],
            )
        ]
        if self._reach(size, rare_end) >= min_size:
            parts += self._combinations(shingles[rare_end:], size, min_size)
        signatures, size_bounds = map(np.concatenate, zip(*parts, strict=True))
        return signatures.view(np.int64), size_bounds

    def _combinations(
        self, frequent: np.ndarray, size: int, min_size: int
    ) -> Iterator[tuple]:
        """Yield the k-wise signatures of frequent shingles, with the maximum matching set size for each.

        Larger sets need more classes to limit the number of combinations. A pair uses the classes of the smaller set's
        tier (its size rounded down to a power of two), so each set is indexed in every tier such a pair could use.
        """
        for exponent in range(min_size.bit_length() - 1, size.bit_length()):
            tier = 1 << exponent
            n_classes, k = self._classes(tier)
            classes = frequent % np.uint64(n_classes)
            class_order = np.argsort(classes, kind="stable")
            class_start = np.searchsorted(classes[class_order], classes[class_order])
            completes_signature = np.empty(len(frequent), bool)
            completes_signature[class_order] = (
                np.arange(len(frequent)) - class_start >= k - 1
            )
            n_unshared = (
                size
                - len(frequent)
                + np.cumsum(completes_signature)
                - completes_signature
            )
            max_sizes = self._reach(size, n_unshared)[class_order]
            max_sizes = (
                max_sizes if size < 2 * tier else np.minimum(max_sizes, 2 * tier - 1)
            )

            # Build combinations backwards from their last shingle, extending with each earlier shingle in the class.
            sorted_shingles = frequent[class_order]
            last = first = np.flatnonzero(max_sizes >= max(tier, min_size))
            hashes = _mix_hashes(
                np.full(len(last), tier, np.uint64), sorted_shingles[last]
            )
            for _ in range(k - 1):
                n_extensions = first - class_start[first]
                parents = np.repeat(np.arange(len(first)), n_extensions)
                first = (
                    first[parents]
                    + np.arange(len(parents))
                    - np.cumsum(n_extensions)[parents]
                )
                hashes = _mix_hashes(hashes[parents], sorted_shingles[first])
                last = last[parents]
            yield hashes, max_sizes[last]

    def _classes(self, tier: int) -> tuple[int, int]:
        """Choose the class count and combination size k so that matching sets share k shingles in some class."""
        max_classes = (math.ceil(self.threshold * tier) - 1) // max(
            self.combination - 1, 1
        )
        target_classes = math.ceil((1 - self.threshold) * tier / 2)
        return (
            (min(max_classes, max(target_classes, 1)), self.combination)
            if max_classes
            else (1, 1)
        )

    def _reach(self, size: int, n_unshared: np.ndarray) -> np.ndarray:
        threshold = self.threshold
        return (size - n_unshared) * (
            threshold.numerator + threshold.denominator
        ) // threshold.numerator - size

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*[words[start:] for start in range(self.width)], strict=False)
        ) or {tuple(words)}


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    hashes = (hashes + values) * HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(29)
