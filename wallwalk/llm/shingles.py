"""Word shingle sets as sorted arrays of 64-bit hashes, and the set-similarity operations that run within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

BAND_BITS = 6

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent between 1 and 100"
            )

    def is_met(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def min_common(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size shares with any matching set."""
        return -(-self.percent * size // 100)

    def max_difference(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and any matching set."""
        return (100 - self.percent) * size // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands that can contain matches no larger than this set. Band b covers the b-bit sizes."""
        return range(max(self.min_common(size).bit_length(), 1), size.bit_length() + 1)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 31)) * _MIX_MULTIPLIER
    return values ^ (values >> 29)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingle hashes of an ASCII-lowercased text. A text with too few words is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = hashes[:n_shingles]
    for shift in range(1, width):
        shingles = shingles * _HASH_MULTIPLIER + hashes[shift : shift + n_shingles]
    shingles = np.sort(_mix_hashes(shingles))
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def blocking_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Return blocking keys such that any two matching sets share one. A key's low ``BAND_BITS`` hold its size band.

    In each band the hash range is split into equal buckets, and a key hashes all of a set's shingles in one bucket.
    Sets that differ in d shingles differ in at most d buckets. So with buckets sorted by descending count, the first
    bucket on which they agree is among the first d + 1 of both. Unrelated texts rarely agree on a whole bucket.
    """
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), shingles.cumsum()))
    keys = [prefix_sums[:0]]
    for band in similarity.bands(len(shingles)):
        band_difference = similarity.max_difference(2**band - 1)
        n_buckets = band_difference * 3 // 2 + 1
        counts = np.bincount(
            ((shingles >> 32) * n_buckets >> 32).view(np.int64), minlength=n_buckets
        )
        n_keys = min(similarity.max_difference(len(shingles)), band_difference) + 1
        buckets = (-counts).argsort(kind="stable")[:n_keys]
        ends = counts.cumsum()[buckets]
        bucket_sums = prefix_sums[ends] - prefix_sums[ends - counts[buckets]]
        keys.append(
            _mix_hashes(bucket_sums + buckets.view(np.uint64) * _HASH_MULTIPLIER)
            << BAND_BITS
            | band
        )
    return np.concatenate(keys).view(np.int64)


def bitmap_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitmap per set as a row of 64-bit words, in which each shingle flips the bit that it hashes to.

    Shared shingles cancel, so the Hamming distance of two signatures is at most the sets' symmetric difference size.
    """
    n_bits = max(64, 2 << max(map(len, sets)).bit_length())
    parities = (
        np.bincount((shingles & (n_bits - 1)).view(np.int64), minlength=n_bits) & 1
        for shingles in sets
    )
    return np.stack([np.packbits(bits).view(np.uint64) for bits in parities])


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two sorted, non-empty arrays."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def find_similar_pairs_in_tile(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    components: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(i, j, intersection size)`` for matching sets that differ in both side and component.

    Candidates are pruned by size, then by signature Hamming distance, and only the rest are intersected. The caller
    may merge ``components`` between yields to skip pairs that are already known to be connected.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = bitmap_signatures(sets)
    size_order = sizes.argsort(kind="stable")
    window_ends = sizes[size_order].searchsorted(
        sizes * 100 // similarity.percent, side="right"
    )
    for position, i in enumerate(size_order[:-1]):
        candidates = size_order[position + 1 : window_ends[i]]
        candidates = candidates[
            (sides[candidates] != sides[i]) & (components[candidates] != components[i])
        ]
        if not sizes[i] or not len(candidates):
            continue
        size_sums = sizes[i] + sizes[candidates]
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[i]
        ).sum(axis=1, dtype=np.int64)
        for j in candidates[
            similarity.is_met((size_sums - hamming_distances) // 2, size_sums)
        ]:
            if components[i] != components[j]:
                overlap = intersection_size(sets[i], sets[j])
                if similarity.is_met(overlap, sizes[i] + sizes[j]):
                    yield i, j, overlap
