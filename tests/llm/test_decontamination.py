"""Decontamination tests, checked against brute-force alignment of every passage and document."""

import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from assayframe.llm import decontamination
from assayframe.llm.decontamination import MatchConfig, find_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, Writer

BENCHMARK_SCHEMA = "item_id bigint, text string"
STRICT_TOLERANCE = MatchConfig(passage_chars=40, edit_rate=0.15, min_chars=20, q=4)


def normalized(text):
    return re.sub(r"[\W_]+", " ", "".join(char.casefold()[0] for char in text or ""))


def min_edit_distance(passage, text):
    chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


@pytest.fixture(scope="module")
def leaks():
    """Return benchmark items, texts with copies near the edit threshold, and expected matches."""
    generator = Writer(1)
    items = [generator.prose(30)[:size] for size in (10, 21, 33, 40, 41, 75)] + [
        "ab" * 20,
        None,
        "",
    ]
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100]
    for _ in range(250):
        chars = list(generator.choice(items[:-2]))
        for _ in range(generator.randrange(9)):
            index = generator.choice([1, 3, generator.randrange(len(chars))])
            chars[index : index + 1] = generator.choices(
                "xy検", k=generator.randrange(3)
            )
        prefix = generator.prose(generator.randrange(4))
        suffix = generator.choice(["", " end"])
        texts.append(prefix + "".join(chars) + suffix)

    expected = {}
    for item_id, item in enumerate(normalized(item).strip() for item in items):
        starts = range(max(len(item) - 40, 0) + 1) if len(item) >= 20 else ()
        for doc_id, text in enumerate(texts):
            passages = [item[start : start + 40] for start in starts]
            edits = min(
                (min_edit_distance(passage, normalized(text)) for passage in passages),
                default=99,
            )
            if edits <= min(len(item), 40) * 15 // 100:
                expected[doc_id, item_id] = edits
    assert 100 < len(expected) < 200
    return items, texts, expected


@pytest.mark.parametrize("block_passages", [1000, 4])
def test_finds_exactly_the_passages_within_edit_threshold(
    documents, table, leaks, block_passages
):
    items, texts, expected = leaks
    benchmark = table(BENCHMARK_SCHEMA, *enumerate(items), *enumerate(items))
    actual = find_contamination(
        documents(texts), benchmark, STRICT_TOLERANCE, block_passages
    ).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_preserves_matches_across_hit_batches(leaks, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    items, texts, expected = leaks
    benchmark = pa.record_batch({"item_id": range(len(items) - 2), "text": items[:-2]})
    passages = SimpleNamespace(
        value=pa.table(
            decontamination._split_into_segments(STRICT_TOLERANCE, benchmark)
        )
    )
    doc_batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [text or "" for text in texts]}
    )
    actual = pa.concat_tables(
        map(
            pa.table,
            decontamination._search_passages(
                passages, STRICT_TOLERANCE, iter([doc_batch])
            ),
        )
    )
    assert {
        (row["doc_id"], row["item_id"]) for row in actual.to_pylist()
    } == expected.keys()


def test_locates_excerpts_ignoring_case_and_punctuation(documents, table):
    generator = Writer(2)
    item = generator.prose(80)
    prefix = "😀 " + generator.prose(40_000) + "\n\n"
    reformatted = item.upper().replace(" ", "!!\n")
    texts = [
        prefix + reformatted + "...",
        item[100:250],
        item[:60],
        item[60:120],
        generator.prose(5000),
    ]
    actual = sorted(
        find_contamination(
            documents(texts), table(BENCHMARK_SCHEMA, (None, item))
        ).collect()
    )
    assert [row.doc_id for row in actual] == [0, 1]
    assert actual[0] == (0, None, 0, len(prefix), len(prefix + reformatted))


def brute_force_matches(items, texts, config=MatchConfig()):
    """Return the minimum edit distance for each matching (doc_id, item_id) pair."""
    benchmark = pa.record_batch({"item_id": range(len(items)), "text": items})
    passages = SimpleNamespace(
        value=pa.table(decontamination._split_into_segments(config, benchmark))
    )
    doc_batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    min_edits = {}
    for columns in decontamination._search_passages(
        passages, config, iter([doc_batch])
    ):
        for row in pa.table(columns).to_pylist():
            pair = row["doc_id"], row["item_id"]
            min_edits[pair] = min(row["edits"], min_edits.get(pair, 99))
    return min_edits


@pytest.mark.parametrize("size", [64, 80, 96, 110])
def test_finds_excerpt_at_every_offset(size, monkeypatch):
    monkeypatch.setattr(decontamination, "_STARTS_PER_STRETCH", 100)
    item = Writer(3).prose(50)
    texts = [f"0{item[start : start + size]}0" for start in range(len(item) - size + 1)]
    assert brute_force_matches([item], texts).keys() == {
        (n, 0) for n in range(len(texts))
    }


def test_short_excerpt_requires_thirteen_whole_words(monkeypatch):
    monkeypatch.setattr(decontamination, "_STARTS_PER_STRETCH", 50)
    generator = Writer(4)
    words = [word[:3] for word in generator.sample(generator.vocabulary, 100)]
    ngrams = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    truncated = [ngram[1:] for ngram in ngrams] + [ngram[:-1] for ngram in ngrams]
    assert brute_force_matches([" ".join(words)], ngrams + truncated) == {
        (n, 0): 0 for n in range(len(ngrams))
    }


@pytest.mark.parametrize(("size", "edits"), [(68, 6), (96, 9)])
def test_enforces_inclusive_edit_threshold_at_every_offset(size, edits):
    item, mid = Writer(5).prose(35), size // 2
    excerpts = [item[start : start + size] for start in range(len(item) - size + 1)]
    # Simulate corruption by overwriting the middle of each excerpt with digits.
    texts = [
        excerpt[:mid] + "0" * n + excerpt[mid + n :]
        for n in (edits, edits + 1)
        for excerpt in excerpts
    ]
    assert brute_force_matches([item], texts) == {
        (n, 0): edits for n in range(len(excerpts))
    }


def test_rejects_edit_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError):
        MatchConfig(edit_rate=0.2, q=8)
