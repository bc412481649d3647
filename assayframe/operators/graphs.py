"""Molecular graphs: atom and bond tables, JSON documents and flat arrays."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import IS_PARSEABLE, SMILES
from assayframe.functions.bonds import bond_arrays, bond_type
from assayframe.functions.columns import column, record
from assayframe.functions.fragments import fragments
from assayframe.functions.smiles import (
    ATOM_FEATURES,
    atom_features,
    tokenize_atoms,
    atomic_number,
    parse_failure_reason,
)
from assayframe.operators.partitioning import (
    HotKeyDetector,
    spread,
    repartition_for_compute,
)
from assayframe.sources.schemas import GRAPH_DOCUMENT_SCHEMA
from assayframe.sources.tables import SourceTables

# Takes a DataFrame and its SMILES column name, and adds `status` and `graph_data`.
# `graph_data` is null unless the status is `valid`.
GraphBuilder = Callable[[DataFrame, str], DataFrame]

_ROWS_PER_BUNDLE = 50_000

# Maps each profiled feature to the graph document array that contains it.
_PROFILED_FEATURES = {
    "symbol": "atoms",
    "formal_charge": "atoms",
    "num_explicit_hs": "atoms",
    "is_aromatic": "atoms",
    "bond_type": "bonds",
}


def parse_structures(
    df: DataFrame, smiles: str = SMILES, by_atom: bool = False
) -> DataFrame:
    """Parse SMILES into `atoms` tokens and `bonds`; both are null if parsing fails."""
    with_bonds = df.withColumn("bonds", bond_arrays(F.col(smiles), by_atom))
    return with_bonds.withColumn(
        "atoms", F.when(F.isnotnull("bonds"), tokenize_atoms(F.col(smiles)))
    )


def filter_parseable_structures(
    df: DataFrame, smiles: str = SMILES, by_atom: bool = False
) -> DataFrame:
    """Return the rows with parseable SMILES, adding their `atoms` and `bonds`."""
    return parse_structures(df, smiles, by_atom).filter(F.isnotnull("bonds"))


def audit_structures(df: DataFrame, smiles: str = SMILES) -> DataFrame:
    """Add `status`: `missing` for null or empty SMILES, otherwise `valid` or `invalid`."""
    smiles_col = F.col(smiles)
    status = F.when(bond_arrays(smiles_col).isNotNull(), "valid").otherwise(
        parse_failure_reason(smiles_col)
    )
    return df.withColumn("status", status)


def with_parseable_flag(tables: SourceTables) -> SourceTables:
    """Add `is_readable` to each structure, indicating whether a dataset would keep its rows.

    The flag is null exactly when the SMILES is, so reconciliation takes both from the same row.
    Each molecule is therefore parsed once, and reports do not need to shuffle SMILES strings.
    """
    smiles_col = F.col(SMILES)
    is_parseable = F.when(smiles_col.isNotNull(), bond_arrays(smiles_col).isNotNull())
    structures = spread(tables.compound_structures, "molregno").withColumn(
        IS_PARSEABLE, is_parseable
    )
    return replace(tables, compound_structures=structures)


def atom_table(
    structures: DataFrame, key: str = "molregno", smiles: str = SMILES
) -> DataFrame:
    """Return one row per atom of each parseable structure."""
    return (
        filter_parseable_structures(structures, smiles)
        .select(key, F.posexplode("atoms").alias("idx", "token"))
        .withColumn("atom", atom_features(F.col("token")))
        .select(key, "idx", "atom.*")
    )


def bond_table(
    structures: DataFrame, key: str = "molregno", smiles: str = SMILES
) -> DataFrame:
    """Return one row per bond of each parseable structure."""
    return (
        filter_parseable_structures(structures, smiles)
        .select(
            key, F.inline(F.arrays_zip("bonds.source", "bonds.target", "bonds.kind"))
        )
        .select(key, "source", "target", bond_type(F.col("kind")).alias("bond_type"))
    )


def graph_arrays(
    structures: DataFrame, key: str = "molregno", smiles: str = SMILES
) -> DataFrame:
    """Convert each parseable structure to flat arrays of atomic numbers and edge endpoints."""
    return filter_parseable_structures(structures, smiles).select(
        key,
        F.transform("atoms", atomic_number).alias("atom_features"),
        F.col("bonds.source").alias("edge_src"),
        F.col("bonds.target").alias("edge_dst"),
    )


def graph_fragments(
    structures: DataFrame, key: str = "molregno", smiles: str = SMILES
) -> DataFrame:
    """Explode each parseable structure into connected components, flagging the first largest."""
    largest_idx = (
        F.array_position("pieces.atom_count", F.array_max("pieces.atom_count")) - 1
    )
    return (
        structures.select(key, fragments(F.col(smiles)).alias("pieces"))
        .select(key, largest_idx.alias("largest"), F.posexplode("pieces"))
        .select(key, "col.*", (F.col("pos") == F.col("largest")).alias("is_largest"))
    )


def graph_json(parsed_df: DataFrame) -> DataFrame:
    """Replace `atoms` and `bonds` with their counts and the JSON document `graph_data`."""
    idx = F.sequence(F.lit(0), F.size("atoms") - 1).alias("idx")
    bond_types = F.transform("bonds.kind", bond_type).alias("bond_type")
    document = record(
        atoms=F.arrays_zip(idx, *[f"atoms.{name}" for name in ATOM_FEATURES]),
        bonds=F.arrays_zip("bonds.source", "bonds.target", bond_types),
    )
    output_cols = {
        "atom_count": F.array_size("atoms"),
        "bond_count": F.array_size("bonds.source"),
        "graph_data": F.when(F.isnotnull("bonds"), F.to_json(document)),
    }
    features_df = parsed_df.withColumn("atoms", F.transform("atoms", atom_features))
    return features_df.withColumns(output_cols).drop("atoms", "bonds")


def written_documents(structures: DataFrame, smiles: str = SMILES) -> DataFrame:
    """Add `status` and, for parseable structures, `graph_data` built from the SMILES as written."""
    status = F.when(F.isnotnull("atom_count"), "valid").otherwise(
        parse_failure_reason(F.col(smiles))
    )
    graphs_df = graph_json(parse_structures(structures, smiles))
    return graphs_df.select(*structures.columns, status.alias("status"), "graph_data")


def graph_table(df: DataFrame, smiles: str = SMILES) -> DataFrame:
    """Return one document per distinct parseable SMILES, with its row count as `molecule_count`."""
    smiles_counts = (
        df.filter(F.col(smiles) != "")
        .groupBy(smiles)
        .agg(F.count("*").alias("molecule_count"))
    )
    # Repartitioning by the SMILES column itself would be merged into the aggregation's shuffle.
    return graph_json(
        filter_parseable_structures(
            repartition_for_compute(smiles_counts, F.xxhash64(smiles)), smiles
        )
    )


def group_by_structure(
    df: DataFrame, smiles: str = SMILES, spread_by: Sequence[str] = ("activity_id",)
) -> DataFrame:
    """Group rows by SMILES, collecting the remaining columns into the array `rows`.

    A graph document is about 100 times the size of its SMILES. Grouping lets it be built once per
    group, after the last shuffle. Rows of a very common structure are salted across tasks by their
    `spread_by` columns and split into groups of bounded size. `df` is scanned twice. Each
    partition is sorted by SMILES, which greatly improves compression of the documents.
    """
    num_salts = HotKeyDetector(df, smiles).salts(smiles)
    salt = F.lit(0) if num_salts is None else F.pmod(F.hash(*spread_by), num_salts)
    row = F.struct(*[column(name) for name in df.columns if name != smiles])
    keyed_df = df.select(
        smiles, F.xxhash64(smiles, salt).alias("share"), row.alias("row")
    )
    return (
        repartition_for_compute(keyed_df, "share")
        .sortWithinPartitions("share")
        .withColumn(
            "piece", F.floor(F.monotonically_increasing_id() / _ROWS_PER_BUNDLE)
        )
        .groupBy("share", "piece", smiles)
        .agg(F.collect_list("row").alias("rows"))
        .drop("share", "piece")
        .sortWithinPartitions(smiles)
    )


def explode_structure_groups(grouped_df: DataFrame, smiles: str = SMILES) -> DataFrame:
    """Explode valid structure groups back into rows, each with its SMILES and `graph_data`."""
    valid_df = grouped_df.filter(F.col("status") == "valid").select(
        smiles, "graph_data", "rows"
    )
    return valid_df.select(smiles, "graph_data", F.inline("rows"))


def attach_graphs(
    df: DataFrame,
    graphs: GraphBuilder = written_documents,
    smiles: str = SMILES,
    spread_by: Sequence[str] = ("activity_id",),
) -> DataFrame:
    """Add `graph_data` and drop rows without a graph. Documents are never shuffled or broadcast."""
    return explode_structure_groups(
        graphs(group_by_structure(df, smiles, spread_by), smiles), smiles
    )


def profile_graph_content(dataset: DataFrame) -> DataFrame:
    """Count the occurrences of each atom and bond feature value, and the rows that contain it.

    Each task aggregates its documents, so only counts are shuffled. Datasets store the rows of a
    structure contiguously, so documents are deduplicated within each batch before parsing.
    """

    def deduplicate_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["graph_data"].value_counts()
            yield pa.record_batch(counts.flatten(), names=["graph_data", "copies"])

    deduplicated_df = dataset.select("graph_data").mapInArrow(
        deduplicate_documents, "graph_data string, copies bigint"
    )
    graphs_df = deduplicated_df.select(
        "copies", F.from_json("graph_data", GRAPH_DOCUMENT_SCHEMA).alias("graph")
    )
    features = [
        record(
            feature=F.lit(name),
            found=F.col(f"graph.{array_field}.{name}").cast("array<string>"),
        )
        for name, array_field in _PROFILED_FEATURES.items()
    ]
    occurrences = F.size("found") - F.size(
        F.array_remove("found", F.col("feature_value"))
    )
    return (
        graphs_df.select("copies", F.inline(F.array(*features)))
        .withColumn("feature_value", F.explode(F.array_distinct("found")))
        .groupBy("feature", "feature_value")
        .agg(
            F.sum(occurrences * F.col("copies")).alias("occurrences"),
            F.sum("copies").alias("row_count"),
        )
    )


def count_graph_atoms(document: Column) -> Column:
    """Return the atom count of a generated graph document from its last `idx`, without parsing."""
    last_atom = F.substring_index(document, '{"idx":', -1)
    return F.substring_index(last_atom, ",", 1).try_cast("int") + 1


def compute_graph_totals(dataset: DataFrame) -> DataFrame:
    """Replace `graph_data` with counts of atoms, aromatic atoms, hydrogens and double bonds.

    Generated documents serialize each field consistently, so string matching avoids JSON parsing.
    """
    document = F.col("graph_data")
    hydrogen_counts = F.regexp_extract_all(
        document, F.lit(r'"num_explicit_hs":([1-9]\d*)')
    )
    counts = {
        "atom_count": count_graph_atoms(document),
        "aromatic_atoms": F.regexp_count(document, F.lit('"is_aromatic":true')),
        "explicit_hs": F.aggregate(
            hydrogen_counts.cast("array<int>"), F.lit(0), lambda acc, x: acc + x
        ),
        "double_bonds": F.regexp_count(document, F.lit('"bond_type":"DOUBLE"')),
    }
    return dataset.withColumns(counts).drop("graph_data")


def with_deposited_structures(
    tables: SourceTables, deposited_df: DataFrame
) -> SourceTables:
    """Replace each molecule's SMILES with the depositor's original `smiles`, where available."""
    joined_df = tables.compound_structures.join(deposited_df, "molregno", "left")
    structures = joined_df.withColumn(SMILES, F.coalesce("smiles", SMILES)).drop(
        "smiles"
    )
    return replace(tables, compound_structures=structures)
