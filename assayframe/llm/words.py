"""Word splitting for text columns, and 64-bit fingerprints of words and word sequences."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayframe.llm.arrays import from_binary, mix64, ranges, to_binary

# The multiplier must be odd to be invertible modulo 2**64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_PUNCTUATION_TO_BLANKS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into one byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `origins[t]` of `data` and
    contains the words in the range [`bounds[t]`, `bounds[t + 1]`).
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def fingerprints(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first `prefix_bytes` bytes, in 8-byte blocks."""
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
        ) + lengths.view(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = ranges(np.ones_like(long_word_idx), n_extra_blocks) << 3
        block_lengths = (lengths[word_idx] - block_offsets).clip(max=8)
        extra_blocks = (
            blocks[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(extra_blocks + block_offsets.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes

    def exact_ids(self) -> np.ndarray:
        """Dictionary-encode the words, so ids are equal if and only if the bytes are equal."""
        return (
            self._spell(np.arange(len(self.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def joined(self, word_idx: np.ndarray) -> pa.Array:
        """Join the selected words of each text with single spaces."""
        offsets = np.searchsorted(word_idx, self.bounds)
        words_by_text = pa.LargeListArray.from_arrays(offsets, self._spell(word_idx))
        return pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary()))

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return ranges(self.bounds[:-1], (self.counts - width + 1).clip(min=0))

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def characters_before(
        self, byte_offsets: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to character offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        n_continuations = np.searchsorted(
            continuation_offsets, [self.origins[text_idx], byte_offsets]
        )
        return (
            byte_offsets
            - self.origins[text_idx]
            - (n_continuations[1] - n_continuations[0])
        )

    def _spell(self, word_idx: np.ndarray) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = to_binary(self.data, offsets)
        return words_and_gaps.take(2 * word_idx)


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace: space and the control characters from tab to carriage return."""
    return _split_buffer(*from_binary(texts, np.uint8))


def split_terms(texts: pa.Array) -> Words:
    """Lowercase and split on whitespace, punctuation and symbols, preserving character offsets."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    data, text_offsets = from_binary(normalized, np.uint8)
    without_punctuation = data.tobytes().translate(_PUNCTUATION_TO_BLANKS)
    return _split_buffer(np.frombuffer(without_punctuation, np.uint8), text_offsets)


def _split_buffer(data: np.ndarray, text_offsets: np.ndarray) -> Words:
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return Words(
        padded, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


class RollingHash:
    """Polynomial rolling hash that fingerprints any span of tokens in constant time."""

    def __init__(self, tokens: np.ndarray):
        powers = np.cumprod(np.full(len(tokens), _HASH_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(tokens), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def fingerprints(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the span of `length` tokens beginning at each index in `starts`."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts]
        )
