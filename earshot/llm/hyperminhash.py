"""Shingling and HyperMinHash sketching for batches of texts.

A sketch (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017) partitions a set's hashes
into buckets. For each bucket's minimum hash, it stores only the leading-zero count and the next
few bits, using a 16-bit register instead of a 64-bit value. Empty buckets have a register of 0.
"""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from earshot.llm.batches import split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used for ranking within a bucket: the most a double can represent exactly.
_RANKED_BITS = 53
# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. LSH bands are sized so that a pair exactly at the threshold
    shares no band with probability at most `miss_rate`, which drops sharply above the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be 1 to 100."
            )

    @property
    def band_width(self) -> int:
        """The largest number of registers per band that satisfies `miss_rate`."""
        widths = np.arange(1, BUCKETS + 1)
        miss_rates = (1 - (self.percent / 100) ** widths) ** (BUCKETS // widths)
        return int(widths[miss_rates <= self.miss_rate].max(initial=1))

    def reached(self, overlap, left_size, right_size):
        """Return whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two full shingle sets meet the threshold. Empty sets never match."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and self.reached(overlap, len(left), len(right))

    def plausible(self, left: "Sketches", right: "Sketches") -> np.ndarray:
        """Return a mask of the sketch pairs that are candidates for exact comparison."""
        similarity, num_buckets = estimate_jaccard(left, right)
        threshold = self.percent / 100
        std_error = np.sqrt(threshold * (1 - threshold) / num_buckets)
        is_close = (
            similarity >= threshold - _STANDARD_ERRORS * std_error - 1 / num_buckets
        )
        return is_close & self.reached(
            np.minimum(left.sizes, right.sizes), left.sizes, right.sizes
        )


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches: `registers` (one row of `BUCKETS` per set) and exact set `sizes`."""

    registers: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, rows) -> "Sketches":
        return Sketches(self.registers[rows], self.sizes[rows])

    @classmethod
    def of(cls, hash_sets: list[np.ndarray]) -> "Sketches":
        """Build sketches from sets of hashes, each of which must be sorted in ascending order."""
        sizes = np.array([len(hashes) for hashes in hash_sets])
        hashes = np.concatenate(hash_sets)
        bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        flat_idx = np.repeat(np.arange(len(hash_sets)) * BUCKETS, sizes) + bucket
        min_idx = np.flatnonzero(np.diff(flat_idx, prepend=-1))
        ranked_bits = (
            hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _RANKED_BITS)
        )
        fraction, bit_length = np.frexp(ranked_bits.astype(np.float64))
        mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(
            np.int32
        ) % 2**MANTISSA_BITS
        registers = np.zeros(len(hash_sets) * BUCKETS, "<u2")
        registers[flat_idx[min_idx]] = (
            _RANKED_BITS - bit_length + 1
        ) << MANTISSA_BITS | mantissa
        return cls(registers.reshape(-1, BUCKETS), sizes)

    @classmethod
    def from_arrow(cls, sketches: pa.StructArray) -> "Sketches":
        """Deserialize sketches produced by `to_arrow`."""
        registers = np.frombuffer(
            b"".join(sketches.field("registers").to_pylist()), "<u2"
        )
        return cls(registers.reshape(-1, BUCKETS), sketches.field("size").to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Serialize the sketches to an Arrow array of `SKETCH_TYPE`."""
        registers = pa.array([row.tobytes() for row in self.registers], pa.binary())
        return pa.StructArray.from_arrays(
            [pa.array(self.sizes), registers], SKETCH_TYPE.names
        )


SKETCH_TYPE = pa.struct({"size": pa.int64(), "registers": pa.binary()})


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order.

    Only ASCII letters are lowercased. A text with fewer than `shingle_words` words produces a
    single shingle, and a null or blank text produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Pad each text with zeros so that shingles do not cross text boundaries.
    padding = shingle_words - 1
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
    )
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for position in range(shingle_words):
        shingles = _splitmix64(shingles) + padded[position : position + len(shingles)]
    shingles = _splitmix64(shingles)

    hash_sets = []
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + row * padding
        count = max(end - start - padding, min(end - start, 1))
        hashes = np.sort(shingles[padded_start : padded_start + count])
        hash_sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return hash_sets


def band_keys(sketches: Sketches, width: int) -> np.ndarray:
    """Return an LSH key per band of `width` registers. `key % BUCKETS` gives the band index."""
    num_bands = BUCKETS // width
    values = _densify(sketches.registers)[:, : num_bands * width].reshape(
        -1, num_bands, width
    )
    keys = np.zeros(values.shape[:2], np.uint64)
    for position in range(width):
        keys = _splitmix64(keys + values[:, :, position])
    return (keys << np.uint64(BUCKET_BITS)).view(np.int64) + np.arange(num_bands)


def estimate_jaccard(left: Sketches, right: Sketches) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of each pair and the number of buckets used.

    Truncated registers can match by chance, so the expected number of collisions is subtracted.
    """
    num_filled = np.count_nonzero(left.registers | right.registers, axis=1)
    num_matches = num_filled - np.count_nonzero(
        left.registers != right.registers, axis=1
    )
    num_filled = np.maximum(num_filled, 1)
    return (
        num_matches - expected_collisions(left.sizes, right.sizes)
    ) / num_filled, num_filled


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash, scaled to [0, 1), is approximately exponentially distributed. Values
    between 2 ** -z and twice that collide if they fall in the same interval of width
    2 ** -(z + mantissa bits). For sets under a billion shingles, the probability of more than 32
    leading zeros is negligible.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    total_rate = np.maximum(left_rate + right_rate, 1 / BUCKETS)
    edges = 2.0 ** -np.arange(33)
    probs = np.diff(np.exp(-np.outer(total_rate, edges)), axis=1)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / total_rate
        * (probs @ edges[1:])
        / 2**MANTISSA_BITS
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Without this, all short texts would collide on their empty bands. Each bucket probes the others
    in its own fixed random order, so two sets match on copied values about as often as on original
    ones (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
    """
    tags = np.arange(BUCKETS, dtype=np.uint32) << 16
    tagged = np.where(registers > 0, tags | registers, 0).astype(np.uint32)
    dense = tagged.copy()
    rows, buckets = np.nonzero((tagged == 0) & tagged.any(axis=1, keepdims=True))
    for probes in _probe_order():
        if not len(rows):
            break
        dense[rows, buckets] = probed_values = tagged[rows, probes[buckets]]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return dense


@cache
def _probe_order() -> np.ndarray:
    """Return a table whose row t holds the bucket that each bucket probes on attempt t."""
    sort_keys = _splitmix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64))
    return np.argsort(sort_keys.reshape(BUCKETS, BUCKETS), axis=0)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
