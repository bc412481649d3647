"""Tests for exact, substring and near-duplicate deduplication against brute-force references."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayframe.llm import exact_dedup, substring_dedup
from assayframe.llm.components import connected_components
from assayframe.llm.exact_dedup import find_exact_duplicates
from assayframe.llm.jaccard_join import drop_near_duplicates, jaccard_join
from assayframe.llm.substring_dedup import remove_repeated_passages
from assayframe.llm.words import RollingHash, split_words
from assayframe.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, Writer, words_of


def reference_connected_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


@pytest.mark.parametrize("block_chars", [2, 4096])
def test_exact_dedup_groups_by_normalized_text(documents, block_chars):
    writer = Writer(1)
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 8 * block_chars]
    texts += [
        "".join(writer.choices("a😀 \n", k=writer.randrange(11))) for _ in range(1500)
    ]
    texts += [
        "x" * (block_chars * n + extra) for n in (1, 2, 3, 3) for extra in (-1, 0, 1)
    ]
    texts += ["one\ntwo"] * 800
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    keep_ids = [normalized.index(text) for text in normalized]
    expected = [
        (n, keep_id, keep_ids.count(keep_id), n == keep_id)
        for n, keep_id in enumerate(keep_ids)
    ]
    actual_df = find_exact_duplicates(documents(texts), block_chars).drop("identity")
    assert sorted(actual_df.collect()) == expected


def test_exact_dedup_spreads_hot_key_across_partitions_without_udfs(
    spark, at_scale, monkeypatch
):
    max_partition_shares, plans = [], []

    def materialize_spy(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        if "hot_symbol" in df.columns:
            sizes = [
                row["count"]
                for row in df.groupBy(F.spark_partition_id()).count().collect()
            ]
            max_partition_shares.append(max(sizes) / sum(sizes))
        return materialize(df, purpose)

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id * sign(id % 3)) AS text"
    )
    assert (
        find_exact_duplicates(docs).where("keep_id = 0 AND group_size = 10000").count()
        == 10_000
    )
    assert max(max_partition_shares) < 0.25 and not re.search(
        "Python|Arrow|Pandas", "".join(plans)
    )


def reference_substring_dedup(texts, window):
    tokenized = [words_of(text) for text in texts]
    doc_ngrams = [
        [tuple(ws[i : i + window]) for i in range(len(ws) - window + 1)]
        for ws in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(tokenized, doc_ngrams):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield " ".join(w for i, w in enumerate(words) if i not in removed), len(
            words
        ), removed


@pytest.mark.parametrize(("window", "counters"), [(1, 8), (6, 0.01), (35, 8)])
def test_removes_all_repeated_windows_regardless_of_sketch_size(
    documents, window, counters
):
    writer = Writer(2)
    passages = [
        writer.prose(size) for size in (window - 1, window, window + 1, 3 * window)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ab " * window,
        "cd " * (window + 1),
        "x y z " * 40,
        writer.prose(30_000),
    ]
    for _ in range(150):
        parts = [writer.prose(writer.randrange(50))]
        parts += writer.choices(passages, k=writer.randrange(3))
        texts.append(
            "\n".join(writer.sample(parts, len(parts))).replace(
                " ", writer.choice(" \t")
            )
        )
    texts += [writer.edited(text, 2) for text in texts[-20:] if text.split()]

    cleaned = sorted(
        remove_repeated_passages(documents(texts), window, counters).collect()
    )
    for row, (text, n_words, removed) in zip(
        cleaned, reference_substring_dedup(texts, window), strict=True
    ):
        assert (row.text, row.n_words, row.n_removed) == (text, n_words, len(removed))
        assert {
            start + k for start, count in row.removed for k in range(count)
        } == removed


def test_distinguishes_windows_with_hash_collisions():
    words = split_words(pa.array(["a b a b c a b"]))
    colliding_hash = RollingHash(np.zeros(7, np.uint64))
    first_matches = substring_dedup._find_first_equal_windows(
        words, colliding_hash, words.windows(2), 2
    )
    assert first_matches.tolist() == [0, 1, 0, 3, 4, 0]


def test_groups_identical_windows_across_batches():
    runs = [
        {"route": 7, "doc_id": n, "first": 0, "count": 2, "weight": 1, "payload": text}
        for n, text in enumerate([b"a b c", b"d e f", b"x a b"])
    ]
    batches = (pa.RecordBatch.from_pylist([run]) for run in runs)
    actual = substring_dedup._group_identical_windows(batches, window=2)
    assert {span for batch in actual for span in zip(*batch.values())} == {
        (0, 0, 1),
        (2, 1, 1),
    }


def find_similar_pairs(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in (words_of(text, lower=True) for text in texts)
    ]
    return shingle_sets, [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


@pytest.fixture(scope="module")
def near_copies():
    """Build near duplicates: clusters near the threshold, a long chain and shared boilerplate."""
    writer = Writer(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    boilerplate = writer.prose(60)
    for size in 4, 12, 30, 60, 100, 200, 2500:
        original = writer.prose(size)
        texts += [
            writer.edited(original, writer.randrange(size // 40 + 3)) for _ in range(20)
        ]
    chain = writer.words(400)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 5)]
    texts += [" ".join(chain[:end]) for end in range(8, 60)]
    texts += [f"{boilerplate} {writer.prose(writer.randrange(40))}" for _ in range(80)]
    return writer.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "tile_sets"),
    [(3, "0.9", 256), (5, "0.8", 4), (1, "0.5", 16), (2, "1", 4)],
)
def test_jaccard_join_counts_each_similar_pair_once(
    documents, near_copies, width, threshold, tile_sets
):
    shingle_sets, edges = find_similar_pairs(near_copies, width, Fraction(threshold))
    roots = reference_connected_components(len(shingle_sets), edges)
    degrees = Counter(node for edge in edges for node in edge)
    joined_df = jaccard_join(documents(near_copies), width, float(threshold), tile_sets)
    expected = [
        (n, len(shingles), roots[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]
    assert sorted(joined_df.collect()) == expected


def test_drop_near_duplicates_keeps_one_document_per_component(
    documents, near_copies, at_scale
):
    texts = near_copies + ["one text that is copied over and over"] * 300
    _, edges = find_similar_pairs(texts, 5, Fraction("0.8"))
    deduped_df = drop_near_duplicates(documents(texts), tile_sets=8)
    assert {row.doc_id for row in deduped_df.collect()} == set(
        reference_connected_components(len(texts), edges)
    )


def test_skipping_connected_pairs_preserves_components(documents, near_copies):
    shingle_sets, edges = find_similar_pairs(near_copies, 3, Fraction("0.9"))
    joined_df = jaccard_join(
        documents(near_copies), 3, 0.9, tile_sets=2, count_links=False
    )
    roots = [row.component_id for row in sorted(joined_df.collect())]
    assert roots == reference_connected_components(len(shingle_sets), edges)


def test_large_near_duplicate_cluster_scales_linearly(documents, monkeypatch):
    tile_assignment_counts = []

    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        tile_assignment_counts.append(
            materialized_df.count() if purpose == "tile-places" else 0
        )
        return materialized_df

    monkeypatch.setattr("assayframe.llm.jaccard_join.materialize", materialize_spy)
    writer = Writer(5)
    original = writer.prose(200)
    duplicates_df = documents([writer.edited(original, 2) for _ in range(5000)])
    assert drop_near_duplicates(duplicates_df, tile_sets=32).select(
        "doc_id"
    ).collect() == [(0,)]
    assert sum(tile_assignment_counts) < 5 * 5000


def test_long_path_forms_single_component(table):
    path = Writer(4).sample(range(-100, 100), 200)
    edges = table(
        "node bigint, root bigint", *((max(e), min(e)) for e in zip(path, path[1:]))
    )
    assert sorted(connected_components(edges).collect()) == [
        (n, -100) for n in range(-99, 100)
    ]
