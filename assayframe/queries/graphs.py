"""Queries that parse SMILES strings into molecular graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import LABEL, IS_PARSEABLE, SMILES
from assayframe.functions.smiles import parse_failure_reason
from assayframe.operators import chemistry, graphs, valences
from assayframe.operators.partitioning import repartition_for_compute
from assayframe.queries import inputs
from assayframe.queries.inputs import ROW_ID
from assayframe.sources.tables import read_table


def structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each molecule's SMILES as valid, invalid or missing."""
    return graphs.audit_structures(inputs.read_structures(spark, data_dir)).select(
        "molregno", "status"
    )


def molecule_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atoms of each parseable structure with element, charge, hydrogens and aromaticity."""
    return graphs.atom_table(inputs.read_structures(spark, data_dir))


def molecule_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed bonds of each parseable structure, with branches and ring closures resolved."""
    return graphs.bond_table(inputs.read_structures(spark, data_dir))


def molecule_graph_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON graph document per distinct parseable structure."""
    graphs_df = graphs.graph_table(read_table(spark, data_dir, "compound_structures"))
    return graphs_df.select(SMILES, "graph_data", "molecule_count")


def graph_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each molecular graph as flat integer arrays for graph models."""
    return graphs.graph_arrays(inputs.read_structures(spark, data_dir))


def graph_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each molecule's connected components to identify salts and mixtures."""
    return graphs.graph_fragments(inputs.read_structures(spark, data_dir))


def chemically_checked_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build molecular graphs with valence checks, aromaticity perception and hydrogen suppression."""
    structures_df = inputs.read_structures(spark, data_dir).select("molregno", SMILES)
    return chemistry.checked_documents(
        repartition_for_compute(structures_df, "molregno")
    )


def atom_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each atom's valence and implicit hydrogens to diagnose chemically invalid structures."""
    return valences.atom_valences(
        inputs.read_all_structures(spark, data_dir), ["origin", "molregno"]
    )


def ring_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chemically valid molecule's ring systems, with largest ring and aromatic bonds."""
    structures_df = repartition_for_compute(
        inputs.read_all_structures(spark, data_dir), "molregno"
    )
    return chemistry.ring_systems(structures_df, ["origin", "molregno"])


def deposition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each structure, as deposited, passes chemical validation."""
    deposited_df = repartition_for_compute(
        read_table(spark, data_dir, "deposited_structures"), "molregno"
    )
    return chemistry.checked_documents(deposited_df, "smiles").drop("graph_data")


def graph_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated rows excluded from datasets because their SMILES is missing or unparseable."""
    curated_df = inputs.curated(spark, data_dir, readability=True)
    rejected_df = curated_df.filter(~F.col(IS_PARSEABLE).eqNullSafe(True))
    status = parse_failure_reason(F.col(SMILES)).alias("status")
    return rejected_df.select(
        *ROW_ID, "target_name", "registry_id", SMILES, LABEL, status
    )
