"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(the `name` column). Adjacent ids are paired, and the pairs assigned ids in the same way, until each
document has a single id. Two ids are equal only if the underlying bytes compared equal, so hash
collisions cannot merge different texts. Only built-in Spark functions are used.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.llm.documents import prepare_corpus, drop_documents
from assayframe.operators.partitioning import HotKeyDetector, lookup_join
from assayframe.sources.scratch import materialize

BLOCK_CHARS = 4096

# Matches any whitespace run that is not already a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"

# Symbol id bit layout: level in the top byte, then sort bucket, then rank within the bucket.
_BUCKET_BITS, _RANK_BITS = 24, 32


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return F.regexp_replace(text, _IRREGULAR_SPACE, " ")


def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal after `normalize_whitespace`.

    Returns `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept` and the group's
    `identity`, which is only meaningful within this result. Null and empty texts form one group.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _group_duplicates(prepare_corpus(docs), block_chars)


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Deduplicate documents by text, keeping each group's smallest id and preserving all columns."""
    return drop_documents(
        docs, lambda corpus: _group_duplicates(corpus, block_chars).filter("NOT kept")
    )


def _group_duplicates(corpus: DataFrame, block_chars: int) -> DataFrame:
    content_ids = _compute_content_ids(corpus, block_chars)
    duplicate_groups = (
        content_ids.groupBy("identity")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    duplicate_groups = materialize(duplicate_groups, "copies")
    joined = lookup_join(content_ids, duplicate_groups, "identity", "left", ["doc_id"])
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "identity",
    )


def _compute_content_ids(corpus: DataFrame, block_chars: int) -> DataFrame:
    """Compute one content id per document. Documents reduced to a single id skip later levels."""
    symbols = _split_into_blocks(corpus, block_chars)
    num_salts = HotKeyDetector(symbols, "symbol").salts("symbol")
    symbols = symbols.withColumn("salts", F.lit(1) if num_salts is None else num_salts)
    content_ids = None
    for level in count():
        symbol_ids = _assign_symbol_ids(symbols, level, any_hot=num_salts is not None)
        resolved = symbol_ids.filter("width = 1").select(
            "doc_id", F.col("name").alias("identity")
        )
        content_ids = (
            resolved if content_ids is None else content_ids.unionByName(resolved)
        )
        if (symbol_ids.agg(F.max("width")).first()[0] or 1) == 1:
            return content_ids
        symbols = _pair_adjacent_ids(symbol_ids.filter("width > 1"))


def _split_into_blocks(corpus: DataFrame, block_chars: int) -> DataFrame:
    """Return one row per block (`symbol`), with its `position` among the text's `width` blocks."""
    pattern = F.lit(f"(?s).{{1,{block_chars}}}")
    with_blocks = corpus.select(
        "doc_id",
        F.regexp_extract_all(normalize_whitespace(F.col("text")), pattern, 0).alias(
            "blocks"
        ),
    )
    with_width = with_blocks.withColumn("width", F.greatest(F.size("blocks"), F.lit(1)))
    return with_width.select(
        "doc_id", "width", F.posexplode_outer("blocks").alias("position", "symbol")
    ).fillna({"position": 0, "symbol": ""})


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair adjacent symbol ids, padding the last pair with null if the count is odd.

    A pair is no more frequent than either of its ids, so it needs no more salts than they do.
    """
    pair_ids = [
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    ]
    return names.groupBy("doc_id", F.shiftright("position", 1).alias("position")).agg(
        F.shiftright(F.max("width") + 1, 1).alias("width"),
        F.struct(pair_ids[0].alias("left"), pair_ids[1].alias("right")).alias("symbol"),
        F.min("salts").alias("salts"),
    )


def _assign_symbol_ids(symbols: DataFrame, level: int, any_hot: bool) -> DataFrame:
    """Replace each symbol with an integer id (`name`) that is unique to its value.

    Symbols are hash-partitioned into buckets, and the id combines the level, bucket and rank within
    the bucket. A hot symbol is salted across `salts` buckets, then takes the minimum of its ids.
    """
    salt = F.pmod(F.hash("doc_id", "position"), F.col("salts"))
    bucket = F.pmod(F.xxhash64("symbol", salt), F.lit(2**_BUCKET_BITS))
    bucket_window = Window.partitionBy("bucket").orderBy("symbol")
    prefix = F.shiftleft(F.col("bucket") + (level << _BUCKET_BITS), _RANK_BITS)
    is_first = ~F.col("symbol").eqNullSafe(F.lag("symbol").over(bucket_window))
    ranked = symbols.withColumn("bucket", bucket).select(
        "doc_id",
        "position",
        "width",
        "salts",
        (prefix + F.dense_rank().over(bucket_window)).alias("name"),
        F.when((F.col("salts") > 1) & is_first, F.col("symbol")).alias("hot_symbol"),
    )
    symbol_ids = materialize(ranked, "names")
    if not any_hot:
        return symbol_ids.drop("hot_symbol")

    canonical_id = F.min("name").over(Window.partitionBy("hot_symbol"))
    id_mapping = symbol_ids.filter("hot_symbol IS NOT NULL").select(
        "name", canonical_id.alias("least")
    )
    joined = symbol_ids.drop("hot_symbol").join(
        materialize(id_mapping, "synonyms"), "name", "left"
    )
    remapped = joined.withColumn("name", F.coalesce("least", "name")).drop("least")
    return materialize(remapped, "names")
