"""Fast text encoding from a tokenizer file, with output identical to the tokenizer's library.

Most tokenizers split on whitespace before applying any merges. For those, texts are split into
words at boundaries that cannot affect the result, and the library encodes each distinct word only
once per worker, which is several times faster.
"""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from assayframe.llm import arrays

_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_BLOCK = 65_536
_WORDS_PER_CALL = 4096
_ID_LISTS = pa.large_list(pa.int32())

# Tokenizer pipeline steps that never operate across a word boundary.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORDWISE_SPLITTERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)

# Possible UTF-8 lead bytes of whitespace and control characters.
_SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer from a tokenizers `.json` file or a sentencepiece `.model` file.

    `version` is a hash of the file content and the library version. The content is shipped with
    the tasks, so the file only needs to exist where the job is submitted.
    """

    version: str
    is_sentencepiece: bool
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a tokenizer file. Relative names resolve against `folder`, else `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        library = {".json": tokenizers, ".model": sentencepiece}.get(path.suffix)
        if library is None:
            raise ValueError(
                f"a tokenizer is a .json or a .model file, not {path.name}"
            )
        content = path.read_bytes()
        digest = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        )
        return cls(digest.hexdigest(), library is sentencepiece, content)

    @property
    def vocabulary_size(self) -> int:
        """The largest token id plus one."""
        if self.is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self.content
            ).vocab_size()
        return (
            max(tokenizers.Tokenizer.from_buffer(self.content).get_vocab().values()) + 1
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets.

        No truncation or padding is applied. The only token added is `end_id`, after each text.
        """
        ids, offsets = _build_encoder(self)(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _build_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    if tokenizer.is_sentencepiece:
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda texts: _flatten(
            processor.encode(texts.to_pylist(), num_threads=1)
        )

    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    if _supports_wordwise_encoding(json.loads(hf_tokenizer.to_str())):
        return _CachedWordEncoder(hf_tokenizer)
    return lambda texts: _flatten(
        [
            hf_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
    )


def _flatten(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    list_array = pa.array(ids, _ID_LISTS)
    return list_array.values.to_numpy(), list_array.offsets.to_numpy()


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(component: dict | None, name: str) -> list[dict]:
        return component.get(name, [component]) if component else []

    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and get_steps(config["pre_tokenizer"], "pretokenizers") in _WORDWISE_SPLITTERS
        and not config["model"].get("dropout")
        and not any(
            token["content"].split() != [token["content"]]
            or any(token[option] for option in ("lstrip", "rstrip", "normalized"))
            for token in config["added_tokens"]
        )
    )


class _CachedWordEncoder:
    """Encoder with a bounded cache of token ids, keyed by word including its leading space.

    The cache is stored as record batches of narrow types, so appending never copies all of it.
    """

    def __init__(self, hf_tokenizer: tokenizers.Tokenizer):
        self._library = hf_tokenizer
        added_lead_bytes = [
            token.content.encode()[0]
            for token in hf_tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = ~np.isin(np.arange(256), [*_SPACE_LEADS, *added_lead_bytes])
        id_type = pa.from_numpy_dtype(
            np.min_scalar_type(max(hf_tokenizer.get_vocab().values()))
        )
        self._memory = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(id_type)}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.from_binary(texts, np.uint8)
        word_offsets = self._cuts(data, text_offsets)
        words = arrays.to_binary(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: text boundaries and each space or newline before a regular word.

        The library also splits there, but not always before whitespace, a special token or the
        end of the text.
        """
        space_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = self._begins_word[data[1:][space_offsets]]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.binary())
        matches = pc.index_in(self._memory["word"], words)
        hit_indices = matches.drop_null().to_numpy()
        positions = np.full(len(words), -1)
        positions[hit_indices] = np.arange(len(hit_indices))
        uncached_words = words.filter(positions < 0)
        positions[positions < 0] = len(hit_indices) + np.arange(len(uncached_words))
        ids = self._memory["ids"].filter(matches.is_valid()).cast(_ID_LISTS).chunks
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            batch = uncached_words.slice(start, _WORDS_PER_CALL)
            ids.append(self._encode(batch))
            self._remember(batch, ids[-1])
        return pa.chunked_array(ids, _ID_LISTS).combine_chunks().take(positions)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        if len(self._memory) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._memory = self._memory[: _REMEMBERED_WORDS * 3 // 4]
        batches = self._memory.to_batches()
        partial_batch = (
            [batches.pop()] if batches and len(batches[-1]) < _WORDS_PER_BLOCK else []
        )
        entries = pa.record_batch({"word": words, "ids": ids}).cast(self._memory.schema)
        self._memory = pa.Table.from_batches(
            [*batches, pa.concat_batches([*partial_batch, entries])]
        )

    def _encode(self, words: pa.Array) -> pa.Array:
        word_strings = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encoding = self._library.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.int32())
        )
