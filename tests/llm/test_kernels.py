"""Tests for executor-side kernels against pure-Python references on generated input."""

import os
import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from assayframe.llm import tokenizer as encoding
from assayframe.llm.bloom_counts import LEVEL_COUNTS, BloomCounts, build_shard, quantize
from assayframe.llm.calibration import Sigmoid
from assayframe.llm.packing import DeficitRoundRobin
from assayframe.llm.quality import solve_svm_dual
from assayframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from assayframe.llm.tokenizer import Tokenizer
from assayframe.llm.toxicity import Gumbel, find_maximal_segments
from assayframe.llm.words import split_terms, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, Writer, reference_token_ids, words_of

# Fragments whose boundaries could make a whole text tokenize differently from its parts.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\xa0",
    "\x85",
    " ",
    "　",
    " ",
    "\x1c",
]
FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'",
    "ll",
    "12",
    "!",
    "é",
    "é",
    "́",
    "ΟΔΟΣ",
    "İ",
    "検",
    "😀",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<", "—", "\0"]


def rows(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\0é\xa0", max_size=40), min_size=2, max_size=8))
def test_split_words_matches_reference_and_assigns_one_id_per_distinct_word(texts):
    words = split_words(pa.array(texts)[1:])
    expected = [words_of(text) for text in texts[1:]]
    flat_words = [word for doc_words in expected for word in doc_words]
    joined = words.joined(np.arange(len(flat_words))).cast(pa.string())
    assert joined.to_pylist() == list(map(" ".join, expected))
    for word_ids in words.fingerprints().tolist(), words.exact_ids().tolist():
        assert (
            len(set(zip(flat_words, word_ids)))
            == len(set(flat_words))
            == len(set(word_ids))
        )


def test_split_terms_ignores_case_and_punctuation_and_preserves_offsets():
    text = "«Ärger»—İ, you😀FOOL!"
    terms = split_terms(pa.array(["é", text]))
    doc_indices = np.ones(4, int)
    starts, ends = (
        terms.characters_before(b[1:], doc_indices) for b in (terms.starts, terms.ends)
    )
    assert [text[a:b] for a, b in zip(starts, ends)] == ["Ärger", "İ", "you", "FOOL"]
    assert terms.fingerprints()[1] == split_terms(pa.array(["ärger"])).fingerprints()[0]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_cached_word_encoding_matches_library_under_eviction(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 500)
    writer = Writer(1)
    tokenizer = Tokenizer.load(name)
    texts = [
        "".join(writer.choices(FRAGMENTS, k=writer.randrange(12)))
        for _ in range(20_000)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], writer.prose(5000)]
    batches = [
        pa.array(texts[start : start + 1000]) for start in range(0, len(texts), 1000)
    ]
    actual = [ids for batch in batches for ids in rows(*tokenizer.encode(batch))]
    assert actual == reference_token_ids(name, texts)
    assert rows(*tokenizer.encode(pa.array(["", ""]), end_id=1)) == [[1], [1]]


def test_word_cache_is_compact_and_not_copied_on_insert(monkeypatch):
    monkeypatch.setattr(encoding, "_WORDS_PER_BLOCK", 1000, raising=False)
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(
        Tokenizer.load(BYTE_TOKENIZER).content
    )
    encoder = encoding._CachedWordEncoder(hf_tokenizer)
    pool = pa.default_memory_pool()
    n_words = 50_000
    baseline_bytes = pool.bytes_allocated()
    encoder(pa.array([" ".join(f"w{i:09d}" for i in range(n_words))]))
    cache_bytes = pool.bytes_allocated() - baseline_bytes
    baseline_bytes = pool.total_bytes_allocated()
    texts = ["w000000007 w000049999 unheard"]
    assert rows(*encoder(pa.array(texts))) == reference_token_ids(BYTE_TOKENIZER, texts)
    assert cache_bytes < 45 * n_words
    assert pool.total_bytes_allocated() - baseline_bytes < cache_bytes / 2


def test_context_sensitive_tokenizers_encode_full_texts(tmp_path):
    content = Tokenizer.load(BYTE_TOKENIZER).content.decode()
    path = tmp_path / "padded.json"
    path.write_text(re.sub(r'(add_prefix_space":\s*)false', r"\1true", content))
    texts = ["one\ntwo  three", ""]
    prefix_tokenizer = Tokenizer.load("padded.json", str(tmp_path))
    assert rows(*prefix_tokenizer.encode(pa.array(texts))) == reference_token_ids(
        str(path), texts
    )
    assert rows(*prefix_tokenizer.encode(pa.array(texts))) != reference_token_ids(
        BYTE_TOKENIZER, texts
    )

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert rows(*Tokenizer.load(path).encode(pa.array(texts))) == expected


@given(st.lists(st.integers(-4, 4).filter(bool), max_size=16))
def test_maximal_segments_match_brute_force(scores):
    cumsum = [0, *accumulate(scores)]
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    candidates = [
        (a, b)
        for a, b in spans
        if cumsum[a] < min(cumsum[a + 1 : b + 1]) and cumsum[b] > max(cumsum[a:b])
    ]
    expected = [
        (a, b - 1, cumsum[b] - cumsum[a])
        for a, b in candidates
        if sum(c <= a and b <= d for c, d in candidates) == 1
    ]
    positive_steps = [
        (i, cumsum[i], cumsum[i + 1]) for i, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_steps) == expected


def test_gumbel_fit_recovers_null_distribution_parameters():
    fitted = Gumbel.fit(
        np.random.default_rng(1).exponential(2.0, 5000), n_terms=1_000_000
    )
    assert (fitted.rate, fitted.decay) == pytest.approx((0.005, 0.5), rel=0.1)


def test_calibration_recovers_sigmoid_and_keeps_prior_on_empty_input():
    rng = np.random.default_rng(2)
    raw_scores = rng.normal(size=20_000)
    fitted = Sigmoid(3, -4).refit(
        raw_scores, rng.random(20_000) < Sigmoid(1.5, 0.5)(raw_scores)
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((1.5, 0.5), abs=0.1)
    assert Sigmoid(3, -4).refit(raw_scores[:0], raw_scores[:0]) == Sigmoid(3, -4)


def test_svm_dual_solver_finds_maximum_margin():
    points = {(2, 0): 1, (3, 5): 1, (-2, 0): -1, (-4, -1): -1}
    vectors = [(np.arange(2), np.array(point, float)) for point in points]
    weights, bias = solve_svm_dual(
        vectors, np.array(list(points.values())), size=2, cost=100
    )
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=0.05)


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    rng = np.random.default_rng(3)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = rng.zipf(2, 50_000)
    shard = build_shard(keys[:50_000], counts, bits_per_entry=12)
    levels = BloomCounts(shard, np.array([0, len(shard)])).levels(keys)
    errors = levels - np.append(quantize(counts), np.zeros(50_000))
    assert errors.min() == 0 and (errors > 0).mean() < 0.007
    assert np.abs(LEVEL_COUNTS[quantize(counts)] / counts - 1).max() < 0.25


def expand_schedule(totals, weights, window):
    """Return the source queue index of each token in the scheduled stream."""
    queues = np.flatnonzero(totals)
    schedule = DeficitRoundRobin(totals, weights, window)
    input_idx, _, position, length = schedule.pieces(
        queues, 0 * queues, np.array(totals)[queues]
    )
    order = np.argsort(position)
    assert position[order].tolist() == [0, *accumulate(length[order])][:-1]
    assert (position % window + length <= window).all() and (length > 0).all()
    return np.repeat(queues[input_idx[order]], length[order]).tolist()


def test_schedule_matches_deficit_round_robin_simulation():
    remaining = [370, 250, 20]
    quanta = [4.625, 3.125, 0.25]
    deficits = [0, 0, 0]
    expected = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            served, deficits[queue] = divmod(deficits[queue] + quantum, 1)
            remaining[queue] -= served
            expected += [queue] * int(served)
    assert expand_schedule([370, 250, 20], quanta, window=8) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.sampled_from([0, 0.001, 1, 2.5, 40])),
        min_size=1,
    ),
    st.integers(1, 50),
)
def test_schedule_serves_each_token_once_for_any_weights(queues, window):
    totals, weights = zip((1, 1), *queues)
    served = np.bincount(
        expand_schedule(totals, weights, window), minlength=len(totals)
    )
    assert tuple(served) == totals


def test_schedule_is_exact_after_trillions_of_tokens():
    totals = np.array([3 * 10**13 + 1, 10**13 + 7, 12345])
    schedule = DeficitRoundRobin(totals.tolist(), totals.tolist(), 2048)
    _, _, position, length = schedule.pieces(np.arange(3), totals - 5000, totals)
    assert length.sum() == 15_000 and (position + length).max() == totals.sum()
