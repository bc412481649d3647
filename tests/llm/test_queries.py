"""The ready-made corpus queries and the pipeline, on the sample tables."""

import re
import zlib
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from assayframe.llm import queries, queries_sql
from assayframe.session import run_concurrently
from tests.compare import assert_same_table
from tests.llm.corpus import reference_token_ids, words_of

QUERIES = (
    corpus_pipeline.run,
    queries.exact_dedup,
    queries.substring_dedup,
    queries.ngram_jaccard_join,
    queries.quality_scores,
    queries.language_model_scores,
    queries.token_counts,
    queries.token_files,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.benchmark_contamination,
)


@pytest.fixture(scope="module")
def results(spark, larger_dir):
    def run(query):
        return query(spark, larger_dir).toArrow().sort_by("doc_id")

    return run_concurrently(
        spark, {query.__name__: partial(run, query) for query in QUERIES}
    )


@pytest.fixture(scope="module")
def docs(larger_dir):
    """The sample documents with their labels, and whether they quote a whole benchmark item."""

    def plain(text):
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    documents, labels, benchmark = (
        pd.read_parquet(f"{larger_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    items = benchmark.text.map(plain)
    documents["leaks"] = [
        any(item in text for item in items) for text in documents.text.map(plain)
    ]
    return documents.merge(labels, "left", "doc_id").sort_values(
        "doc_id", ignore_index=True
    )


def assign_folds(docs, folds):
    return docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup"])
def test_query_matches_its_sql(results, larger_dir, name):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{larger_dir}/documents.parquet'"
        )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(results[name], expected)


def test_exact_copies_lie_in_one_component(results):
    components = (
        results["ngram_jaccard_join"].to_pandas().set_index("doc_id").component_id
    )
    copies = results["exact_dedup"].to_pandas()
    assert components[copies.doc_id].tolist() == components[copies.keep_id].tolist()
    assert components.nunique() < copies.kept.sum()


def test_every_link_among_near_copies_is_counted(spark, table, tmp_path):
    words = [f"w{n}" for n in range(90)]
    edits = [[*words[:at], "other", *words[at + 1 :]] for at in range(40)]
    texts = [words, words, words[:50], *edits]
    rows = table("doc_id bigint, text string", *enumerate(map(" ".join, texts)))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    sets = [set(zip(text, text[1:], text[2:])) for text in texts]
    links = [sum(10 * len(a & b) >= 9 * len(a | b) for b in sets) - 1 for a in sets]

    found = queries.ngram_jaccard_join(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_links for row in found] == links
    assert [row.component_id for row in found] == [0, 0, 2, *[0] * len(edits)]


@pytest.mark.parametrize(
    ("name", "label", "folds", "fold", "accuracy"),
    [
        ("quality_scores", "quality", 5, 0, 0.98),
        ("toxicity_scores", "toxic", 4, 2, 0.93),
    ],
)
def test_held_out_labels_are_predicted(
    results, docs, name, label, folds, fold, accuracy
):
    scores = results[name].to_pandas()
    assert scores.held_out.equals(assign_folds(docs, folds) == fold)
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    is_right = scores.predicted == docs[label]
    assert is_right[scores.held_out & docs[label].notna()].mean() > accuracy


def test_the_language_model_beats_the_unigrams_on_held_out_texts(results, docs):
    scores = results["language_model_scores"].to_pandas()
    assert scores.held_out.equals(assign_folds(docs, 5) == 1)
    assert scores.n_tokens.tolist() == [len(words_of(text)) + 1 for text in docs.text]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_token_queries_agree_with_the_library(results, docs):
    by_bytes = reference_token_ids(queries.BYTE_TOKENIZER, docs.text)
    counts = results["token_counts"].to_pandas()
    assert counts.n_tokens.tolist() == list(map(len, by_bytes))
    assert counts.over_limit.equals(counts.n_tokens > 512)

    by_words = reference_token_ids(queries.WORD_TOKENIZER, docs.text)
    assert results["token_files"]["ids_crc32"].to_pylist() == [
        checksum([*i, 1]) for i in by_words
    ]

    ended = {doc_id: [*ids, 1] for doc_id, ids in zip(docs.doc_id, by_bytes)}
    pieces = results["packed_sequences"].to_pandas()
    assert pieces.length.sum() == sum(map(len, ended.values()))
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == checksum(
            ended[piece.doc_id][piece.start :][: piece.length]
        )


def test_quoted_benchmark_items_are_flagged_and_nothing_else(results, docs):
    assert (
        results["benchmark_contamination"]["contaminated"].to_pylist()
        == docs.leaks.tolist()
    )


def test_every_stage_of_the_pipeline_takes_effect_and_clean_documents_stay(
    results, docs
):
    pieces = results["run"].to_pandas()
    groups = results["ngram_jaccard_join"].to_pandas()
    is_kept = docs.doc_id.isin(pieces.doc_id)
    assert is_kept[docs.toxic == 1].mean() < 0.4 and not is_kept[docs.leaks].any()
    assert groups.component_id[is_kept].is_unique
    is_alone = ~groups.component_id.duplicated(keep=False)
    assert is_kept[(docs.toxic == 0) & ~docs.leaks & is_alone].mean() > 0.95
    assert set(pieces.groupby("sequence_id").length.sum()[:-1]) == {2048}
