"""Tests for operators and stages on nulls, duplicates, column name collisions and empty tables."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayframe.llm.decontamination import flag_contaminated
from assayframe.llm.exact_dedup import find_exact_duplicates
from assayframe.llm.jaccard_join import jaccard_join
from assayframe.llm.language_model import score_texts, train_language_model
from assayframe.llm.packing import pack_documents
from assayframe.llm.quality import fit_quality_model, score_quality
from assayframe.llm.substring_dedup import remove_repeated_passages
from assayframe.llm.token_counts import count_tokens
from assayframe.llm.token_store import read_tokens, write_tokens
from assayframe.llm.toxicity import fit_toxicity_model, score_toxicity
from assayframe.llm.unigrams import score_unigrams
from assayframe.session import run_concurrently
from assayframe.sources.scratch import scratch_path
from tests.compare import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
UNIQUE_ID_ROWS = [
    (-(2**63), None, None, None, None),
    (0, "", "en", "web", 0),
    (1, "the greater text", "en", None, 16),
    (2, "twice over", None, "web", 10),
    (2**63 - 1, "twice  over", "en", "books", 11),
]
DIRTY_ROWS = [
    *UNIQUE_ID_ROWS,
    UNIQUE_ID_ROWS[0],
    UNIQUE_ID_ROWS[3],
    (1, "a lesser text", "de", "web", 13),
    (None, "x", "en", "", 1),
]
CLASHING_NAMES = """
    row place count score label name symbol width position identity kept keep_id set_id digest key
    component_id spans shard queue ids start length offset item_id n_tokens _salt a.b
""".split()
STAGES = dict(corpus_pipeline.STAGES)


def make_labels(docs):
    return docs.select(
        "doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id") % 2).alias("label")
    )


def language_scores(docs, _):
    model = train_language_model(docs)
    return score_texts(docs, model).join(
        score_unigrams(docs, model.vocabulary), "doc_id"
    )


def stored_tokens(docs, tokenizer):
    path = scratch_path(docs.sparkSession, "store")
    write_tokens(docs, tokenizer, path, 1)
    return read_tokens(docs.sparkSession, path)


def counted_tokens(docs, tokenizer):
    return count_tokens(docs, tokenizer, scratch_path(docs.sparkSession, "cache"))


OPERATORS = {
    "exact": lambda docs, _: find_exact_duplicates(docs),
    "substring": lambda docs, _: remove_repeated_passages(docs),
    "jaccard": lambda docs, _: jaccard_join(docs),
    "quality": lambda docs, _: score_quality(
        docs, fit_quality_model(docs, make_labels(docs))
    ),
    "language": language_scores,
    "counts": counted_tokens,
    "store": stored_tokens,
    "toxic": lambda docs, _: score_toxicity(
        docs, fit_toxicity_model(docs, make_labels(docs))
    ),
    "packed": lambda docs, tokenizer: pack_documents(docs, tokenizer, 1),
    "leaks": lambda docs, _: flag_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
}


@pytest.fixture(scope="module")
def results(spark, table, tokenizer, sample_dir):
    dirty_df = table(SCHEMA, *DIRTY_ROWS).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("mine"))
    )
    inputs = {
        "tidy": table(SCHEMA, *UNIQUE_ID_ROWS),
        "untidy": dirty_df,
        "empty": table(SCHEMA),
    }

    def run_case(name, input_kind):
        if name in STAGES:
            return STAGES[name](spark, inputs[input_kind], sample_dir).collect()
        return OPERATORS[name](inputs[input_kind], tokenizer).collect()

    cases = [(name, input_kind) for name in OPERATORS for input_kind in inputs]
    cases += [
        (name, input_kind) for name in STAGES for input_kind in ("untidy", "empty")
    ]
    return run_concurrently(spark, {case: partial(run_case, *case) for case in cases})


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_empty_result(results, name):
    assert results[name, "empty"] == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_ignore_duplicate_ids_null_ids_and_extra_columns(results, name):
    assert {row.doc_id for row in results[name, "tidy"]} == {
        row[0] for row in UNIQUE_ID_ROWS
    }
    assert_same_rows(results[name, "untidy"], results[name, "tidy"])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [0, 1, 2, 3, 4]),
        ("exact_dedup", [0, 2, 3]),
        ("ngram_jaccard_join", [0, 1, 2, 3]),
        ("benchmark_decontamination", [0, 1, 2, 3, 4]),
    ],
)
def test_filtering_stages_preserve_all_columns(results, name, kept):
    expected = [(*UNIQUE_ID_ROWS[i], *["mine"] * len(CLASHING_NAMES)) for i in kept]
    assert sorted(results[name, "untidy"]) == expected


def test_packing_stage_packs_each_document_once(results):
    assert sorted(row.doc_id for row in results["packing", "untidy"]) == [
        row[0] for row in UNIQUE_ID_ROWS
    ]


def test_models_trained_on_empty_data_return_default_scores(table):
    docs = table(SCHEMA, *UNIQUE_ID_ROWS)
    empty_df = table(SCHEMA)
    quality_df = score_quality(docs, fit_quality_model(docs, make_labels(empty_df)))
    assert [row.score for row in quality_df.collect()] == [0.5] * 5
    toxicity_df = score_toxicity(docs, fit_toxicity_model(docs, make_labels(empty_df)))
    assert all(0 < row.score < 0.3 for row in toxicity_df.collect())
    model = train_language_model(empty_df)
    for broadcast_limit in -1, 0:
        assert [
            row.score for row in score_texts(docs, model, broadcast_limit).collect()
        ] == [0] * 5
