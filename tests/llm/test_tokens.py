"""Round-trip tests for token counts, token stores and sequence packing."""

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from assayframe.llm.packing import assemble_sequences, pack_documents
from assayframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from assayframe.llm.token_counts import count_tokens
from assayframe.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from assayframe.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, Writer, reference_token_ids

WRITER = Writer(1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b",
    *(WRITER.prose(WRITER.randrange(80)) for _ in range(400)),
]
SOURCES = WRITER.choices(
    ["web", "books", "code", "", None], [12, 5, 2, 1, 1], k=len(TEXTS)
)


@pytest.fixture(scope="module")
def ended():
    return [[*ids, 1] for ids in reference_token_ids(BYTE_TOKENIZER, TEXTS)]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, documents, tokenizer, tmp_path
):
    def run_and_count_cached(texts, name=BYTE_TOKENIZER, encoder=tokenizer):
        rows = sorted(count_tokens(documents(texts), encoder, str(tmp_path)).collect())
        assert [row.n_tokens for row in rows] == list(
            map(len, reference_token_ids(name, texts))
        )
        assert [row.n_bytes for row in rows] == [
            len((text or "").encode()) for text in texts
        ]
        return spark.read.parquet(str(tmp_path)).count()

    n_distinct = len({text or "" for text in TEXTS})
    assert run_and_count_cached(TEXTS * 2) == n_distinct
    # Use a tokenizer that cannot be loaded to verify that cache hits are never encoded.
    assert (
        run_and_count_cached(
            TEXTS, encoder=replace(tokenizer, is_sentencepiece=True, content=b"")
        )
        == n_distinct
    )
    assert run_and_count_cached([*TEXTS[:5], "new", "new"]) == n_distinct + 1
    assert (
        run_and_count_cached(
            ["one  two"], WORD_TOKENIZER, Tokenizer.load(WORD_TOKENIZER)
        )
        == n_distinct + 2
    )


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, documents, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / request.param
    layout = StorageLayout(
        request.param, row_group_bytes=20_000, page_bytes=2048, page_rows=8
    )
    write_tokens(documents(TEXTS), tokenizer, str(path), 1, layout, shards=3)
    return path


def test_store_round_trips_token_ids_and_offsets(spark, store, ended):
    starts = np.cumsum([0, *map(len, ended)])
    expected = [(n, starts[n], len(ids), ids) for n, ids in enumerate(ended)]
    assert sorted(read_tokens(spark, str(store)).collect()) == expected


def test_parquet_files_are_sorted_encoded_and_indexed_as_configured(store):
    files = [pq.ParquetFile(path) for path in sorted(store.glob("tokens/*.parquet"))]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == [
        *range(len(TEXTS))
    ]
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    doc_id_meta, ids_meta = (files[0].metadata.row_group(0).column(i) for i in (0, 4))
    assert doc_id_meta.has_column_index and ids_meta.has_offset_index
    assert ("RLE_DICTIONARY" in ids_meta.encodings) == (store.name == "dictionary")
    assert ("DELTA_BINARY_PACKED" in ids_meta.encodings) == (store.name == "delta")


def test_store_supports_range_reads_predicate_pushdown_and_column_pruning(
    spark, store, ended, capsys
):
    stream = [token for ids in ended for token in ids]
    for start, end in (20_001, 60_000), (len(stream) - 1, len(stream) + 9), (7, 7):
        rows = sorted(read_token_range(spark, str(store), start, end).collect())
        assert [token for row in rows for token in row.ids] == stream[start:end]

    read_tokens(spark, str(store)).filter("doc_id = 77").select("start").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,77)" in plan and "ids:" not in plan


def test_write_tokens_raises_if_store_exists(documents, tokenizer, store):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents(["other"]), tokenizer, str(store), 1)


@pytest.fixture(scope="module")
def sourced(table):
    rows = zip(range(len(TEXTS)), TEXTS, SOURCES)
    return table("doc_id bigint, text string, source string", *rows)


def validate_and_count_window_sources(pieces, expected_ids, window):
    """Return each window's token counts by source.

    Also assert that the pieces cover all documents and windows without gaps or overlaps.
    """
    ids_by_doc = defaultdict(list)
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == len(ids_by_doc[piece.doc_id]) and piece.length > 0
        assert piece.offset == windows[piece.sequence_id].total()
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        windows[piece.sequence_id][piece.source] += piece.length
    assert ids_by_doc == dict(enumerate(expected_ids))
    assert all(
        windows[sequence_id].total() == window
        for sequence_id in range(len(windows) - 1)
    )
    return list(windows.values())


@pytest.mark.parametrize("max_queues", [32, 2])
def test_windows_match_corpus_source_distribution(
    sourced, tokenizer, ended, max_queues
):
    pieces = pack_documents(sourced, tokenizer, 1, window=512, max_queues=max_queues)
    windows = validate_and_count_window_sources(pieces.collect(), ended, 512)
    source_totals = sum(windows, Counter())
    for source, n_tokens in source_totals.most_common(max_queues):
        assert all(
            abs(w[source] - 512 * n_tokens / source_totals.total()) < 5
            for w in windows[:-1]
        )


@pytest.mark.parametrize("max_queues", [32, 3])
def test_shared_queues_preserve_source_proportions(table, tokenizer, ended, max_queues):
    rows = [(n, text, f"site {n % 45}") for n, text in enumerate(TEXTS)]
    longest_id = max(range(len(TEXTS)), key=lambda n: len(ended[n]))
    rows[longest_id] = longest_id, TEXTS[longest_id], "one long book"
    docs = table("doc_id bigint, text string, source string", *rows)
    pieces = pack_documents(docs, tokenizer, 1, window=512, max_queues=max_queues)
    windows = validate_and_count_window_sources(pieces.collect(), ended, 512)
    source_totals = sum(windows, Counter())
    for source, n_tokens in source_totals.items():
        # Skip the first window, which is skewed while the queues build up their initial deficits.
        assert all(
            abs(w[source] - 512 * n_tokens / source_totals.total()) < 8
            for w in windows[1:-1]
        )


def test_mixture_weights_apply_until_source_is_exhausted_without_data_loss(
    sourced, tokenizer, ended
):
    mixture = {"web": 1, "books": 1, "code": 3, "absent": 5}
    pieces = pack_documents(sourced, tokenizer, 1, 500, mixture)
    windows = validate_and_count_window_sources(pieces.collect(), ended, 500)
    assert windows[0] == windows[5] == {"web": 100, "books": 100, "code": 300}
    assert {"web": 250, "books": 250} in windows and set(windows[-1]) <= {"", None}


def test_packing_is_independent_of_partitioning(
    sourced, tokenizer, at_scale, configure
):
    baseline = pack_documents(sourced, tokenizer, 1).collect()
    configure("spark.sql.shuffle.partitions", 13)
    assert sorted(
        pack_documents(sourced.repartition(5), tokenizer, 1).collect()
    ) == sorted(baseline)


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 1, 0, 0, 0, 0, 0]), (11, [257, 257, 257, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    table, tokenizer, words, last
):
    docs = table("doc_id bigint, text string, source string", (5, " a" * words, None))
    pieces = pack_documents(docs, tokenizer, 1, window=8)
    sequences = sorted(assemble_sequences(pieces, pad_id=0, window=8).collect())
    assert sequences == [(0, 8, [257] * 8, [5], [0]), (1, words - 7, last, [5], [0])]
