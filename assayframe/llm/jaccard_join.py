"""Exact Jaccard self-join on word shingle sets, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Prefix filtering assigns the sets to *neighbourhoods* (candidate blocks), so that each similar
   pair is compared in exactly one. Without it, the number of tiles per size band would grow
   quadratically with the corpus.
3. Each neighbourhood is partitioned by size band into tiles of bounded size. Within a tile, the
   Hamming distance between two hashed bitmaps gives an upper bound on the overlap (Sandes, Teodoro
   and Melo, 2017). Only pairs that pass this filter are verified by sorted-array intersection.
4. Each tile emits a spanning forest and link counts rather than pairs, and the forests are merged
   into connected components.

Shingles are represented by 64-bit fingerprints. The filters have no false negatives, and neither
candidates nor results are capped.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.components import connected_components
from assayframe.llm.documents import prepare_corpus, drop_documents
from assayframe.llm.frequent import build_frequency_sketch
from assayframe.llm.tasks import BatchIterator, ColumnBatch, map_chunks, map_stream
from assayframe.llm.words import RollingHash, split_words
from assayframe.operators.partitioning import lookup_join, get_shuffle_partitions
from assayframe.sources.scratch import materialize

SETS_PER_TILE = 256

# A set occupies one extra slot in its tile per this many shingles.
_SHINGLES_PER_SLOT = 2000
_BITS_PER_SHINGLE = 4
_TILE_KEYS = ("home", "band", "left", "right")
_ROWS_PER_BATCH = 4096
# When one link can make many comparisons redundant, candidates are verified in growing batches.
_INITIAL_BATCH_SIZE = 4
# Above this many sets per tile, it is faster to factor out majority shingles before counting links.
_DENSE_TILE_THRESHOLD = 16


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = SETS_PER_TILE,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and ASCII-lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a null or blank text never matches. Returns `doc_id`,
    `n_shingles`, `component_id` (the smallest id in the connected component) and `n_links` (the
    number of other documents linked directly). Rows with a null id are dropped, and the rest are
    deduplicated by id.

    Counting the links among k distinct near-duplicates takes k^2/2 comparisons, distributed evenly
    across tiles. With `count_links=False`, `n_links` is omitted and already connected pairs are
    skipped. The components are the same, and the work for such a group is linear in k.
    """
    joined = _run_similarity_join(
        prepare_corpus(docs), _Rule.of(shingle_words, threshold, count_links), tile_sets
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    rule = _Rule.of(shingle_words, threshold, count_links=False)
    is_duplicate = F.col("component_id") < F.col("doc_id")
    return drop_documents(
        docs,
        lambda corpus: _run_similarity_join(corpus, rule, tile_sets).filter(
            is_duplicate
        ),
    )


@dataclass(frozen=True)
class _Rule:
    """Match criteria, and whether to find every link or only enough to build the components."""

    shingle_words: int
    threshold: Fraction
    count_links: bool

    @classmethod
    def of(cls, shingle_words: int, threshold: float, count_links: bool) -> "_Rule":
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        return cls(
            shingle_words, Fraction(threshold).limit_denominator(10**6), count_links
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of this size shares with any match."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def surplus(self, size: np.ndarray) -> np.ndarray:
        """Return how many shingles to add to the minimum prefix that prefix filtering requires."""
        return (size - self.least_overlap(size)) // 2

    def links(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check which pairs meet the threshold, using exact arithmetic on overlap and size sum."""
        union = total_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def _run_similarity_join(corpus: DataFrame, rule: _Rule, tile_sets: int) -> DataFrame:
    signatures = materialize(_compute_set_signatures(corpus, rule), "shingle-sets")
    sets = signatures.groupBy("digest", "n_shingles", "spare").agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    sets = materialize(sets, "distinct-sets")
    doc_counts = sets.select("digest", "set_id", "copies")

    members = _assign_neighbourhoods(_build_postings(sets)).join(
        doc_counts.drop("digest"), "set_id"
    )
    linked = _link_similar_sets(
        corpus,
        _with_piece_counts(_assign_cells(members, rule), tile_sets),
        rule,
        tile_sets,
    )

    matched_sets = doc_counts.join(
        linked.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    matched_sets = materialize(
        matched_sets.filter("copies > 1 OR links > 0"), "linked-sets"
    )
    joined = lookup_join(
        signatures.drop("keys"), matched_sets, "digest", "left", ["doc_id"]
    )
    has_matches = (F.col("n_shingles") > 0) & F.col("set_id").isNotNull()
    component_id = F.when(has_matches, F.coalesce("root", "set_id")).otherwise(
        F.col("doc_id")
    )
    n_links = F.when(
        has_matches, F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    ).otherwise(0)
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        n_links.alias("n_links"),
    )


def _link_similar_sets(
    corpus: DataFrame, members: DataFrame, rule: _Rule, tile_sets: int
) -> DataFrame:
    """Return each linked set as `node`, with its `links` count and its `root` (null for roots).

    When links are not counted, the first pass compares all pieces of a cell against its first piece
    only. This connects most of a large cluster, so only the remaining sets need a full comparison.
    """
    forests = _compute_tile_links(
        corpus, _assign_tiles(members, all_pieces=rule.count_links), rule
    )
    roots = connected_components(forests)
    pending = members.filter("own > 1")
    if not (rule.count_links or pending.isEmpty()):
        reassigned = _with_piece_counts(
            _demote_largest_components(pending, roots), tile_sets
        )
        extra_forests = _compute_tile_links(
            corpus, _assign_tiles(reassigned, all_pieces=True), rule
        )
        roots = connected_components(extra_forests.drop("links").unionByName(roots))
        forests = forests.unionByName(extra_forests)
    return (
        forests.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )


def _compute_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's fingerprint and byte length, plus the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, (words.counts - width + 1).clip(min=1), 0)
    starts = arrays.ranges(words.bounds[:-1], counts)
    lengths = np.repeat(words.counts.clip(max=width), counts)
    byte_offsets = arrays.counts_to_offsets(words.ends - words.starts)
    fingerprints = RollingHash(words.fingerprints()).fingerprints(starts, lengths)
    return (
        fingerprints,
        byte_offsets[starts + lengths] - byte_offsets[starts],
        arrays.counts_to_offsets(counts),
    )


def _compute_set_signatures(corpus: DataFrame, rule: _Rule) -> DataFrame:
    """Compute each document's set size, set digest and prefix (its first `keys` in sort order).

    Any shingle ordering is correct as long as all documents use the same one. This one puts
    shingles not known to be frequent first, and longer ones first among those, as they tend to be
    rarer. Two linked sets share more than `spare` of their keys (Wang, Li and Feng, 2012).
    """
    frequency_sketch = corpus.sparkSession.sparkContext.broadcast(
        build_frequency_sketch(
            corpus, lambda texts: _compute_shingles(texts, rule.shingle_words)[0]
        )
    )

    def compute_signatures(chunk: pa.RecordBatch) -> ColumnBatch:
        fingerprints, byte_lengths, offsets = _compute_shingles(
            chunk["text"], rule.shingle_words
        )
        length_rank = (63 - byte_lengths.clip(max=63)).view(np.uint64)
        keys = frequency_sketch.value.rarest_first(
            fingerprints, (length_rank << 58) | (fingerprints >> 6)
        )
        spans = [slice(start, end) for start, end in pairwise(offsets.tolist())]
        sets = [arrays.sorted_distinct(fingerprints[span]) for span in spans]
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = rule.least_overlap(sizes)
        prefix_lengths = sizes - min_overlap + 1 + rule.surplus(sizes)
        prefixes = [
            arrays.sorted_distinct(keys[span])[:n]
            for span, n in zip(spans, prefix_lengths)
        ]
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "spare": rule.surplus(min_overlap),
            "keys": [prefix.view(np.int64) for prefix in prefixes],
        }

    schema = (
        "doc_id bigint, n_shingles bigint, digest binary, spare int, keys array<bigint>"
    )
    return map_chunks(corpus, compute_signatures, schema)


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index of shared prefix keys, omitting each set's `spare` most frequent.

    A set that shares only a line or a phrase with other sets gets no postings.
    """
    entries = sets.select("set_id", F.explode("keys").alias("key"))
    shared_keys = materialize(
        entries.groupBy("key").count().filter("count > 1"), "shared-keys"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "key")
    postings = (
        lookup_join(entries, shared_keys, "key", "inner", ["set_id"])
        .withColumn("place", F.row_number().over(frequency_window))
        .join(sets.select("set_id", "n_shingles", "spare"), "set_id")
        .filter("place > spare")
    )
    return materialize(postings.select("key", "set_id", "n_shingles"), "postings")


def _assign_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Assign each set to its neighbourhoods (`home`), with `resident` marking the primary one.

    The primary neighbourhood is identified by the smallest set id among those sharing a key, so
    near-duplicates usually get the same one. Two sets that share a key but have different primary
    neighbourhoods are compared in the one with the smaller id.
    """
    key_stats = postings.groupBy("key").agg(
        F.min("set_id").alias("home"), F.count("*").alias("sets")
    )
    assignments = (
        lookup_join(postings, key_stats.filter("sets > 1"), "key", "inner", ["set_id"])
        .groupBy("set_id", "n_shingles")
        .agg(F.min("home").alias("home"), F.collect_list("key").alias("keys"))
    )
    assignments = materialize(assignments, "homes")
    exploded = assignments.select(
        "set_id", "n_shingles", "home", F.explode("keys").alias("key")
    )
    key_neighbourhoods = exploded.select("key", F.col("home").alias("host")).distinct()
    replica_targets = lookup_join(
        exploded, key_neighbourhoods, "key", "inner", ["set_id"]
    ).filter("host < home")
    replicas = replica_targets.select(
        "set_id", "n_shingles", F.col("host").alias("home")
    ).distinct()
    residents = assignments.drop("keys").withColumn("resident", F.lit(True))
    members = residents.unionByName(replicas.withColumn("resident", F.lit(False)))
    return materialize(members, "neighbourhoods")


def _assign_cells(members: DataFrame, rule: _Rule) -> DataFrame:
    """Replicate each set to every `cell` (neighbourhood and size band) that may contain a match.

    Similar sets fall in the same or adjacent bands. A band's resident sets are compared with each
    other, with residents of the next band up, and with non-residents of the same or adjacent bands.
    """
    size_band = F.floor(F.log("n_shingles") / (1e-6 - math.log(rule.threshold)))
    band_offsets = F.sequence(F.lit(-1), F.when(F.col("resident"), 0).otherwise(1))
    return members.withColumn("step", F.explode(band_offsets)).select(
        "set_id",
        "copies",
        F.struct("home", (size_band + F.col("step")).alias("band")).alias("cell"),
        (F.col("resident") & (F.col("step") == 0)).alias("resident"),
        (1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places"),
    )


def _with_piece_counts(members: DataFrame, tile_sets: int) -> DataFrame:
    """Add each cell's piece (hash bucket) counts: `own` for residents, `other` for the rest."""

    def count_pieces(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("places")).otherwise(0)) / tile_sets
        )

    is_resident = F.col("resident")
    cells = members.groupBy("cell").agg(
        count_pieces(is_resident).alias("own"),
        count_pieces(~is_resident).alias("other"),
        F.count("*").alias("sets"),
    )
    candidate_cells = cells.filter("own > 0 AND sets > 1").drop("sets")
    return materialize(
        lookup_join(members, candidate_cells, "cell", "inner", ["set_id"]), "cells"
    )


def _demote_largest_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Mark each cell's largest component as non-resident to skip comparisons within it."""
    with_roots = members.join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "set_id")), "cells"
    )
    sizes = with_roots.groupBy("cell", "root").count()
    largest = sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    return lookup_join(with_roots, largest, "cell", "inner", ["set_id"]).selectExpr(
        "set_id", "copies", "cell", "root <> largest AS resident", "places"
    )


def _assign_tiles(members: DataFrame, all_pieces: bool) -> DataFrame:
    """Replicate each set to its tiles, which pair a resident `left` piece with any `right` one."""
    is_resident = F.col("resident")
    n_resident_pieces = F.col("own")
    n_other_pieces = F.col("other")
    set_hash = F.xxhash64("set_id")
    piece = F.when(is_resident, F.pmod(set_hash, n_resident_pieces)).otherwise(
        n_resident_pieces + F.pmod(set_hash, n_other_pieces)
    )
    n_left_pieces = n_resident_pieces if all_pieces else F.lit(1)
    n_tiles = F.when(
        piece < n_left_pieces, n_resident_pieces + n_other_pieces
    ).otherwise(n_left_pieces)
    paired_piece = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("partner")
    paired = members.select(
        "set_id", "copies", "cell.*", piece.alias("piece"), paired_piece
    )
    tile_columns = {
        "left": F.least("piece", "partner"),
        "right": F.greatest("piece", "partner"),
    }
    return paired.withColumns(tile_columns).drop("partner")


def _compute_tile_links(
    corpus: DataFrame, assignments: DataFrame, rule: _Rule
) -> DataFrame:
    """Compute the spanning forest and link counts of every tile."""
    assignments = materialize(assignments, "tile-places")
    tiles = (
        _prefilter_by_bitmap(
            corpus.withColumnRenamed("doc_id", "set_id"), assignments, "set_id"
        )
        .join(assignments, "set_id")
        .repartition(get_shuffle_partitions(corpus), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "piece", "set_id")
    )
    schema = "node bigint, root bigint, links bigint"
    return materialize(
        map_stream(tiles, partial(_compare_tiles, rule=rule), schema), "forests"
    )


def _prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Prefilter rows for a join using a broadcast bitmap of the join keys (at most 2**20 words)."""
    key_hash = F.xxhash64(join_key)
    word_index = F.shiftrightunsigned(key_hash, 64 - 20)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def _compare_tiles(chunks: BatchIterator, rule: _Rule) -> Iterator[ColumnBatch]:
    def iter_members() -> Iterator[dict]:
        for chunk in chunks:
            fingerprints, _, offsets = _compute_shingles(
                chunk["text"], rule.shingle_words
            )
            for row, (start, end) in zip(
                chunk.drop_columns("text").to_pylist(), pairwise(offsets)
            ):
                yield row | {
                    "shingles": arrays.sorted_distinct(fingerprints[start:end])
                }

    tiles = groupby(
        iter_members(), lambda member: [member[name] for name in _TILE_KEYS]
    )
    rows = (row for _, tile in tiles for row in _compare_tile(list(tile), rule))
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield dict(zip(("node", "root", "links"), map(list, zip(*batch))))


def _compare_tile(members: list[dict], rule: _Rule) -> Iterator[tuple[int, int, int]]:
    """Return (id, smallest connected id, linked document count) for each linked set in a tile."""
    sets = [member["shingles"] for member in members]
    sizes = np.array([len(shingles) for shingles in sets])
    ids, doc_counts, pieces = (
        np.array([m[k] for m in members]) for k in ("set_id", "copies", "piece")
    )
    bitmaps = _build_bitmaps(sets, sizes)
    roots = ids.copy()
    link_counts = np.zeros_like(ids)
    right = np.flatnonzero(pieces == members[0]["right"])
    encoded_sets = (
        _diff_from_majority(sets)
        if rule.count_links and len(sets) > _DENSE_TILE_THRESHOLD
        else sets
    )
    encoded_sizes = np.array([len(shingles) for shingles in encoded_sets])

    def prune_candidates(left: int, candidates: np.ndarray) -> np.ndarray:
        return (
            candidates
            if rule.count_links
            else candidates[roots[candidates] != roots[left]]
        )

    for left in np.flatnonzero(pieces == members[0]["left"]):
        candidates = prune_candidates(left, right[right > left])
        # Each differing bit implies a shingle that is in only one of the two sets.
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            axis=1, dtype=np.int64
        )
        total_size = sizes[left] + sizes[candidates]
        max_overlap = np.minimum(
            (total_size - hamming) // 2, np.minimum(sizes[left], sizes[candidates])
        )
        candidates = candidates[rule.links(max_overlap, total_size)]
        batch_size = len(candidates) if rule.count_links else _INITIAL_BATCH_SIZE
        while len(candidates):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            overlap = _compute_intersection_sizes(
                encoded_sets[left],
                [encoded_sets[i] for i in batch.tolist()],
                encoded_sizes[batch],
            )
            diff_size = encoded_sizes[left] + encoded_sizes[batch] - 2 * overlap
            total_size = sizes[left] + sizes[batch]
            matches = batch[rule.links((total_size - diff_size) // 2, total_size)]
            link_counts[left] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[left]
            merged_roots = arrays.sorted_distinct(roots[np.append(matches, left)])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
            candidates = prune_candidates(left, candidates)
    return zip(
        *(values[link_counts > 0].tolist() for values in (ids, roots, link_counts))
    )


def _build_bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, hashing each shingle to one bit."""
    n_bits = 64 * math.ceil(sizes.max() * _BITS_PER_SHINGLE / 64)
    bits = np.zeros((len(sets), n_bits), bool)
    bits[
        arrays.counts_to_row_indices(sizes),
        arrays.hash_to_bucket(np.concatenate(sets), n_bits),
    ] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _diff_from_majority(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference with the majority shingles, as sorted arrays.

    This encoding preserves the symmetric difference between any two sets, and produces short
    arrays for near-duplicates.
    """
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority = shingles[2 * counts > len(sets)]
    return [
        np.setxor1d(shingle_set, majority, assume_unique=True) for shingle_set in sets
    ]


def _compute_intersection_sizes(
    shingles: np.ndarray, candidates: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the sorted `shingles` array with each candidate."""
    if not len(shingles):
        return np.zeros_like(sizes)
    probes = np.concatenate(candidates)
    found = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return np.diff(arrays.counts_to_offsets(found)[arrays.counts_to_offsets(sizes)])
