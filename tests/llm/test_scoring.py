"""Tests for classifier accuracy on held-out data and language model scores against exact counts."""

import math
from collections import Counter

import pytest

from assayframe.llm.bloom_counts import LEVEL_COUNTS, quantize
from assayframe.llm.documents import sample_labels
from assayframe.llm.language_model import score_texts, train_language_model
from assayframe.llm.quality import fit_quality_model, score_quality
from assayframe.llm.toxicity import (
    _deduplicate_labelled,
    fit_toxicity_model,
    score_toxicity,
)
from assayframe.llm.unigrams import score_unigrams
from tests.llm.corpus import EDGE_CASE_TEXTS, Writer, words_of

LABEL_SCHEMA = "doc_id bigint, label int"
# Made-up insults.
INSULTS = ["grobnik", "snarfle", "blörk", "wretchle"]


def test_label_sample_is_bounded_deterministic_and_excludes_invalid_labels(table):
    dirty_rows = (0, 1), (600, None), (None, 1), (601, 7)
    labels = table(LABEL_SCHEMA, *[(n, n % 2) for n in range(500)], *dirty_rows)
    expected = [(n, n % 2 or n == 0) for n in range(500)]
    assert sorted(sample_labels(labels, 1000).collect()) == expected
    sample = sorted(sample_labels(labels, 50).collect())
    assert len(sample) == 50
    assert sample == sorted(sample_labels(labels.repartition(3), 50).collect())


@pytest.mark.parametrize("bounds", [{}, {"max_rows": 250, "max_indicators": 30_000}])
def test_quality_model_classifies_held_out_documents(documents, table, bounds):
    writer = Writer(1)
    # Synthetic corruptions that simulate low-quality text.
    corruptions = [str.upper, lambda word: f"{word} |", lambda word: f"{word} " * 9]
    is_good = [writer.random() < 0.75 for _ in range(500)]
    texts = [
        " ".join(
            map(
                str if good else writer.choice(corruptions),
                writer.words(writer.randint(20, 150)),
            )
        )
        for good in is_good
    ]
    docs = documents(texts)
    labels = table(LABEL_SCHEMA, *enumerate(map(int, is_good[:300])))
    scores = dict(
        score_quality(docs, fit_quality_model(docs, labels, **bounds)).collect()
    )
    assert [scores[n] >= 0.3 for n in range(300, 500)] == is_good[300:]


@pytest.fixture(scope="module")
def toxicity(documents, table):
    """Return a writer, a toxic text generator and a toxicity scoring function.

    The model's training set includes 300 duplicates of one toxic text.
    """
    writer = Writer(2)

    def make_toxic_text():
        words = writer.words(writer.randint(20, 200)) + writer.choices(INSULTS, k=3)
        return " ".join(writer.sample(words, len(words)))

    texts = [writer.prose(writer.randint(20, 200)) for _ in range(500)]
    texts += [make_toxic_text() for _ in range(80)] + [make_toxic_text()] * 300
    labels = table(LABEL_SCHEMA, *[(n, int(n >= 500)) for n in range(len(texts))])
    model = fit_toxicity_model(documents(texts), labels)
    return (
        writer,
        make_toxic_text,
        lambda texts: sorted(score_toxicity(documents(texts), model).collect()),
    )


def test_flags_toxic_texts_without_false_positives(toxicity):
    writer, make_toxic_text, score = toxicity
    clean = [writer.prose(writer.randint(1, 400)) for _ in range(300)] + [
        writer.prose(50_000)
    ]
    assert all(
        row.score < 0.3 and not row.passages
        for row in score([*clean, *EDGE_CASE_TEXTS])
    )
    assert all(
        row.score >= 0.3 for row in score([make_toxic_text() for _ in range(100)])
    )


def test_locates_all_toxic_passages_in_long_text(toxicity):
    writer, _, score = toxicity
    insults = ["GROBNIK, snarfle—Blörk", "wretchle you grobnik you snarfle"]
    text = f"{writer.prose(3000)} «{insults[0]}!» {writer.prose(3000)} {insults[1]}"
    (row,) = score([text])
    assert [text[passage.start : passage.end] for passage in row.passages] == insults
    assert row.score >= 0.3 and all(passage.p_value < 0.05 for passage in row.passages)


def test_detects_passage_of_rare_insults(documents, table):
    writer = Writer(6)
    # Made-up insults that each appear in only two training texts.
    rare_insults = [f"{n}grob" for n in range(100)]
    texts = [writer.prose(100) for _ in range(500)]
    texts += [
        " ".join([writer.prose(100), *rare_insults[n % 25 :: 25]]) for n in range(50)
    ]
    labels = table(LABEL_SCHEMA, *[(n, int(n >= 500)) for n in range(len(texts))])
    model = fit_toxicity_model(documents(texts), labels)
    passage = " ".join(rare_insults[:20])
    text = f"{writer.prose(500)} {passage} {writer.prose(500)}"
    toxic, clean = sorted(
        score_toxicity(documents([text, writer.prose(1000)]), model).collect()
    )
    assert [passage in text[span.start : span.end] for span in toxic.passages] == [True]
    assert toxic.score >= 0.3 > clean.score and not clean.passages


def test_training_dedup_removes_only_true_duplicates(table):
    writer = Writer(5)
    footer = writer.prose(12)
    original = writer.prose(400)
    texts = [f"{writer.prose(20)} {footer}" for _ in range(200)] + [
        "one",
        "two",
        original,
        "",
    ]
    duplicates = [writer.edited(original, 1) for _ in range(50)] + texts[100:]
    rows = [(n, text, 0) for n, text in enumerate(texts + duplicates)] + [
        (-1, original, 1)
    ]
    deduped_df = _deduplicate_labelled(
        table("doc_id bigint, text string, label int", *rows)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        *range(-1, len(texts))
    ]


@pytest.fixture(scope="module")
def language(documents):
    """Return texts of recurring phrases, their token streams, n-gram counts and a language model.

    The counts and the model are built from the first 200 texts only.
    """
    writer = Writer(3)
    phrases = [writer.prose(6) for _ in range(60)]
    texts = [
        " ".join([*writer.choices(phrases, k=8), writer.prose(5)]) for _ in range(260)
    ]
    texts = [*EDGE_CASE_TEXTS[::2], *texts, *EDGE_CASE_TEXTS[1::2]]
    streams = [["", *words_of(text, lower=True), ""] for text in texts]
    counts = Counter(
        tuple(stream[end - n : end])
        for stream in streams[:200]
        for end in range(2, len(stream) + 1)
        for n in range(1, min(end, 3) + 1)
    )
    model = train_language_model(documents(texts[:200]), order=3, bits_per_entry=1024)
    return texts, streams, counts, model


@pytest.mark.parametrize("max_broadcast", [0, 50, 2**20])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    documents, language, max_broadcast
):
    texts, streams, counts, model = language
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    scored = sorted(
        score_unigrams(documents(texts), model.vocabulary, max_broadcast).collect()
    )
    for row, stream in zip(scored, streams, strict=True):
        freqs = [counts[token,] for token in stream[1:]]
        assert (row.n_tokens, row.n_known) == (len(freqs), sum(map(bool, freqs)))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in freqs)
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**30])
def test_large_bloom_filter_scores_match_quantized_counts(
    documents, language, max_broadcast_bytes
):
    texts, streams, counts, model = language
    smoothing = model.smoothing

    def probability(*ngram):
        count, context_count = LEVEL_COUNTS[
            quantize([counts[ngram], counts[ngram[:-1]]])
        ]
        if len(ngram) == 1:
            return smoothing.unigrams.probability(count)
        n_successors = smoothing.spread * max(context_count, 1) ** smoothing.growth
        return (count + n_successors * probability(*ngram[1:])) / (
            context_count + n_successors
        )

    expected = [
        sum(
            math.log10(probability(*stream[:end][-3:]))
            for end in range(2, len(stream) + 1)
        )
        for stream in streams
    ]
    scored = sorted(score_texts(documents(texts), model, max_broadcast_bytes).collect())
    assert [row.score for row in scored] == pytest.approx(expected)


def test_held_out_texts_score_higher_than_shuffled_texts(documents, language):
    texts, writer = language[0], Writer(4)
    model = train_language_model(documents(texts[:200]))
    held_out = texts[200:250]
    shuffled = [
        " ".join(writer.sample(text.split(), len(text.split()))) for text in held_out
    ]
    scores = dict(score_texts(documents(held_out + shuffled), model).collect())
    assert all(0 > scores[n] > scores[n + 50] + 10 for n in range(50))
