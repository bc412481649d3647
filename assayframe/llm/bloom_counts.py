"""Log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes successive levels until the first miss. It never underestimates the
level, and the probability of an overestimate decreases geometrically with the size of the error.

The filter is sharded by key. Each shard is sized for its own entries, so the error rate is
independent of the corpus.
"""

from dataclasses import dataclass

import numpy as np

from assayframe.llm import arrays

# Minimum count and representative count for each level. Level 0 means the key is absent.
_LEVEL_MIN_COUNTS = np.unique(np.ceil(1.5 ** np.arange(100)))
LEVEL_COUNTS = np.append(
    0, np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1))
)

# An entry sets four bits in each of two machine words, which costs two memory accesses.
_WORDS_PER_ENTRY, _BITS_PER_WORD = 2, 4
_PROBE_STEP = 0x9E3779B97F4A7C15


def quantize(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to levels. Counts up to 3 are exact; larger ones are within 25%."""
    return np.searchsorted(_LEVEL_MIN_COUNTS, counts, side="right")


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's bit array, as 64-bit words, from distinct keys and their counts."""
    levels = quantize(counts)
    words = np.zeros(levels.sum() * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for probe_idx in range(_WORDS_PER_ENTRY):
            np.bitwise_or.at(words, *_compute_probe(keys, level, probe_idx, len(words)))
    return words


@dataclass(frozen=True)
class BloomCounts:
    """One or all shards of a filter, concatenated in `words` with shard offsets in `bounds`."""

    words: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's level as the number of consecutive membership tests it passes."""
        shard_idx = arrays.hash_to_bucket(keys, len(self.bounds) - 1)
        shard_starts = self.bounds[shard_idx]
        shard_sizes = np.diff(self.bounds)[shard_idx]
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.flatnonzero(shard_sizes)
        for level in range(1, len(LEVEL_COUNTS)):
            for probe_idx in range(_WORDS_PER_ENTRY):
                word_idx, mask = _compute_probe(
                    keys[active_idx], level, probe_idx, shard_sizes[active_idx]
                )
                active_idx = active_idx[
                    self.words[shard_starts[active_idx] + word_idx] & mask == mask
                ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels


def _compute_probe(
    keys: np.ndarray, level: int, probe_idx: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix64(
        keys + (level * _WORDS_PER_ENTRY + probe_idx) * _PROBE_STEP % 2**64
    )
    bit_masks = [
        np.uint64(1) << (hashes >> 6 * bit & 63) for bit in range(_BITS_PER_WORD)
    ]
    return arrays.hash_to_bucket(hashes, num_words), np.bitwise_or.reduce(bit_masks)
