"""Test corpus helpers. All text is synthetic, including the toxic and corrupted samples."""

import os
import random
import re
import string

import tokenizers

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one ",
    " one",
    "one\ttwo",
    "one  two",
]
EDGE_CASE_TEXTS += [
    "one\xa0two",
    "one\x1ctwo",
    "nul\0",
    "nul",
    "Ärger ß İ",
    "ärger ß İ",
    "検査 😀",
]
EDGE_CASE_TEXTS += ["x" * 9000, "x😀" * 5000]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def reference_token_ids(file_name: str, texts: list[str | None]) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the `tokenizers` library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


class Writer(random.Random):
    """Generates random text from a synthetic vocabulary with Zipf-distributed word frequencies."""

    def __init__(self, seed: int):
        super().__init__(seed)
        letters = string.ascii_lowercase + "äé"
        self.vocabulary = [
            "".join(self.choices(letters, k=self.randint(2, 12))) for _ in range(2000)
        ]
        self.weights = [1 / rank for rank in range(1, 2001)]

    def words(self, num_words: int) -> list[str]:
        return self.choices(self.vocabulary, self.weights, k=num_words)

    def prose(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply random edits, each deleting a word or replacing it with one or two random words."""
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + 1] = self.words(self.randint(len(words) == 1, 2))
        return " ".join(words)
