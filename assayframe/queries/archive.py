"""Queries that inspect and upgrade the datasets of an earlier release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import LABEL, LABEL_BINS, IS_PARSEABLE, SMILES
from assayframe.operators.distributions import density_curve, histogram
from assayframe.plans import archive
from assayframe.queries import inputs
from assayframe.sources.scratch import scratch_path


def audit_archived_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's status, size, missing values, invalid structures and label statistics."""
    return archive.audit_archive(inputs.archive(spark, data_dir))


def organism_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the organisms found in datasets that are expected to be human-only."""
    return archive.audit_organism_scope(inputs.archive(spark, data_dir))


def dataset_label_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each dataset's labels as a sanity check."""
    df = archive.normalize_column_names(inputs.archive(spark, data_dir))
    histogram_df = histogram(df, "target", LABEL_BINS, by="dataset_name")
    return histogram_df.withColumnRenamed("mean", "mean_label")


def label_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each dataset's labels at 200 points."""
    df = archive.normalize_column_names(inputs.archive(spark, data_dir))
    return density_curve(df, "target", by="dataset_name")


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows of each dataset, with truncated graph data."""
    return archive.preview_archive(inputs.archive(spark, data_dir))


def compare_dataset_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archived and current versions of the full dataset by structure."""
    old_df = inputs.archive(spark, data_dir).filter(
        F.col("dataset_name") == "all_graph"
    )
    new_df = (
        inputs.curated(spark, data_dir, readability=True)
        .filter(IS_PARSEABLE)
        .select(SMILES, LABEL)
    )
    return archive.compare_dataset_versions(old_df, new_df)


def upgrade_archived_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add graphs to the archived datasets and write them in the current graph-only schema."""
    folder = output or scratch_path(spark, "upgraded")
    return archive.upgrade_archive(inputs.archive(spark, data_dir), folder)
