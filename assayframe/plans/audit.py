"""Reports that compare multiple named datasets."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import DESCRIPTORS, LABEL_BINS, LABEL_COLUMN_ALIASES, SMILES
from assayframe.functions.columns import column
from assayframe.functions.numeric import finite_or_null
from assayframe.operators.distributions import density_curve, histogram
from assayframe.operators.encoding import get_indicator_names, indicator_shares
from assayframe.operators.graphs import count_graph_atoms
from assayframe.operators.projection import (
    find_column,
    melt,
    nan_to_null,
    select_numeric,
)
from assayframe.operators.statistics import SUMMARY, describe_groups
from assayframe.sources.scratch import create_literal_df

Datasets = Mapping[str, DataFrame]


def summarize_datasets(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """Return one row per dataset with its shape, structure and atom counts, and label range."""
    atom_count = count_graph_atoms(F.col("graph_data")).alias("atoms")
    combined_df = stack(datasets, lambda df: df.select(SMILES, "target", atom_count))
    variants_df = combined_df.withColumnRenamed("dataset_name", "variant")
    # Only the distinct count needs a row per structure, so keep other metrics out of its shuffle.
    structure_counts = (
        variants_df.select("variant", SMILES).distinct().groupBy("variant").count()
    )
    metrics_df = variants_df.groupBy("variant").agg(
        F.count("*").alias("row_count"),
        F.sum("atoms").alias("atom_count"),
        F.min("target").alias("min_target"),
        F.avg("target").alias("mean_target"),
        F.max("target").alias("max_target"),
    )
    totals_df = metrics_df.join(structure_counts, "variant").select(
        "variant",
        "row_count",
        F.col("count").alias("structure_count"),
        *metrics_df.columns[2:],
    )
    schemas_df = create_literal_df(
        spark,
        [
            (name, len(df.columns), ",".join(d for d in DESCRIPTORS if d in df.columns))
            for name, df in datasets.items()
        ],
        "variant string, column_count int, descriptors string",
    )
    return (
        schemas_df.join(totals_df, "variant", "left")
        .fillna(0, ["row_count", "structure_count", "atom_count"])
        .select(
            "variant",
            "row_count",
            "column_count",
            "descriptors",
            *totals_df.columns[2:],
        )
    )


def column_statistics(datasets: Datasets) -> DataFrame:
    """Compute summary statistics for each dataset's numeric columns, including indicators."""

    def melt_numeric(df: DataFrame) -> DataFrame:
        melted_df = melt(nan_to_null(df), select_numeric(df).columns, "double")
        return melted_df.replace(get_indicator_names(df), subset="column_name")

    keyed_df = stack(datasets, melt_numeric).withColumn(
        "name", F.struct("dataset_name", "column_name")
    )
    return describe_groups(keyed_df, "name", "value").select(
        "name.*", "value_count", *SUMMARY
    )


def label_histograms(datasets: Datasets) -> DataFrame:
    """Compute a histogram of each dataset's labels."""
    return histogram(
        stack(datasets, _select_labels), "label", LABEL_BINS, by="dataset_name"
    )


def label_densities(datasets: Datasets) -> DataFrame:
    """Estimate a smoothed density curve for each dataset's labels."""
    return density_curve(stack(datasets, _select_labels), "label", by="dataset_name")


def summarize_organisms(datasets: Datasets) -> DataFrame:
    """Return the row count and share of each organism indicator, for datasets that have them."""
    return stack(datasets, partial(indicator_shares, prefix="org")).withColumnRenamed(
        "value", "organism_group"
    )


def stack(datasets: Datasets, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `report` to each dataset and union the results, tagged with `dataset_name`."""
    tagged = [
        report(df).select(F.lit(name).alias("dataset_name"), "*")
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.union, tagged)


def _select_labels(dataset: DataFrame) -> DataFrame:
    return dataset.select(get_label_column(dataset))


def get_label_column(dataset: DataFrame) -> Column:
    """Resolve the label column by its known aliases; missing or non-finite labels become null."""
    name = find_column(dataset, LABEL_COLUMN_ALIASES)
    return finite_or_null(
        (column(name) if name else F.lit(None)).try_cast("double")
    ).alias("label")


def preaggregate_by_structure(df: DataFrame) -> DataFrame:
    """Aggregate each Arrow batch by `smiles` into counts and the min, sum and max of `label`.

    This needs no shuffle. Totals are exact for any row order, and each SMILES string is processed
    about once when its rows are contiguous, as they are in our datasets.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggs = [
            ([], "count_all"),
            *(("label", f) for f in ("count", "min", "sum", "max")),
        ]
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                "smiles", use_threads=False
            )
            yield from groups.aggregate(aggs).to_batches()

    schema = (
        "smiles string, count_all bigint, label_count bigint, "
        "label_min double, label_sum double, label_max double"
    )
    partials_df = df.select("smiles", "label").mapInArrow(aggregate_batches, schema)
    return partials_df.toDF("smiles", "rows", "labels", "low", "total", "high")


def label_summary_aggs(suffix: str) -> list[Column]:
    """Return min, mean and max label aggregates for the output of `preaggregate_by_structure`."""
    return [
        F.min("low").alias(f"min_{suffix}"),
        F.try_divide(F.sum("total"), F.sum("labels")).alias(f"mean_{suffix}"),
        F.max("high").alias(f"max_{suffix}"),
    ]
