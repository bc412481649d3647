"""Inspect stored datasets using only their files, regardless of which tool wrote them.

Every report is keyed by `path`, so two releases can be compared side by side. A path that is
`missing` or `unreadable` is reported with that status, while any other error fails the job.
"""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from assayframe.defaults import (
    HUMAN,
    LABEL_COLUMN_ALIASES,
    OTHER,
    SMILES_COLUMN_ALIASES,
    UNKNOWN,
)
from assayframe.functions.bonds import bond_arrays
from assayframe.functions.columns import column
from assayframe.functions.numeric import finite_or_null
from assayframe.operators.encoding import decode_one_hot
from assayframe.operators.profile import shape_summary, value_counts
from assayframe.operators.projection import columns_of_type, find_column
from assayframe.plans import audit
from assayframe.plans.reports import write_reports
from assayframe.session import run_concurrently
from assayframe.sources import storage
from assayframe.sources.parquet import parquet_scan
from assayframe.sources.scratch import create_literal_df

logger = logging.getLogger(__name__)

PREVIEW_ROWS, PREVIEW_CHARACTERS = 3, 200

# Spark error classes that indicate a problem with the dataset's own files.
_READ_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "COLUMN_ALREADY_EXISTS",
    "CONFLICTING_DIRECTORY_STRUCTURES",
    "CONFLICTING_PARTITION_COLUMN_NAMES",
    "PARQUET_TYPE_ILLEGAL",
    "PARQUET_TYPE_NOT_RECOGNIZED",
    "PARQUET_TYPE_NOT_SUPPORTED",
)
_SUMMARY = """
    path string, status string, row_count bigint, column_count int, null_cells bigint,
    smiles_column string, label_column string, invalid_structures bigint,
    min_label double, mean_label double, max_label double
"""
_COLUMNS = """
    path string, status string, column_name string, column_number int, data_type string,
    row_count bigint, null_count bigint, first_texts array<string>, first_numbers array<double>
"""
_ORGANISMS = "path string, organism string, row_count bigint, verdict string"


@dataclass(frozen=True)
class _Dataset:
    rows: DataFrame
    row_count: int
    null_counts: Sequence[int]


class StoredDatasets:
    """Reports on the datasets at the given paths, resolved relative to `root` if provided.

    Each dataset is first fully scanned in a separate job, so a corrupt file cannot affect the rest.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], root: str | None = None
    ):
        self._spark = spark
        full_paths = {path: f"{root}/{path}" if root else path for path in paths}
        results = run_concurrently(
            spark,
            {p: partial(_load_dataset, spark, uri) for p, uri in full_paths.items()},
        )
        self._readable = {
            path: result
            for path, result in results.items()
            if isinstance(result, _Dataset)
        }
        self._faults = [
            (path, status)
            for path, status in results.items()
            if isinstance(status, str)
        ]

    def summary(self) -> DataFrame:
        """Return one row per path with its shape, null and invalid SMILES counts, and label range."""
        return self._table(_summarize, _SUMMARY)

    def columns(self) -> DataFrame:
        """Return one row per path and column with its type, null/NaN count and first values."""
        return self._table(_describe_columns, _COLUMNS)

    def organisms(self) -> DataFrame:
        """Count rows per dataset and organism, classified as `human`, `unknown` or `foreign`.

        A dataset with no organism data is `unchecked`, which must not be treated as a pass.
        """
        organism_dfs = {
            path: dataset.rows.select(organism_col.alias("organism"))
            for path, dataset in self._readable.items()
            if dataset.row_count
            and (organism_col := _get_organism_column(dataset.rows)) is not None
        }
        skipped = [
            *self._faults,
            *((p, "unchecked") for p in self._readable if p not in organism_dfs),
        ]
        report = create_literal_df(
            self._spark, [(p, None, 0, status) for p, status in skipped], _ORGANISMS
        )
        if not organism_dfs:
            return report
        verdict = (
            F.when(F.col("organism") == HUMAN, "human")
            .when(~F.col("organism").isin(UNKNOWN, OTHER), "foreign")
            .otherwise("unknown")
        )
        combined_df = audit.stack(organism_dfs, lambda rows: rows)
        counts_df = value_counts(combined_df, "dataset_name", "organism", dropna=False)
        return report.union(counts_df.withColumn("verdict", verdict))

    def write_reports(self, folder: str) -> dict[str, DataFrame]:
        """Write the inspection reports, plus statistics and histograms for the readable datasets."""
        datasets = {path: dataset.rows for path, dataset in self._readable.items()}

        def bind_report(
            report: Callable[[audit.Datasets], DataFrame],
        ) -> Callable[[], DataFrame]:
            return lambda: report(datasets).withColumnRenamed("dataset_name", "path")

        reports = {
            "summary": self.summary,
            "columns": self.columns,
            "organisms": self.organisms,
        }
        if datasets:
            reports |= {
                "column_types": bind_report(partial(audit.stack, report=shape_summary)),
                "column_statistics": bind_report(audit.column_statistics),
                "label_histograms": bind_report(audit.label_histograms),
                "label_densities": bind_report(audit.label_densities),
            }
        return write_reports(self._spark, reports, folder)

    def _table(
        self, describe: Callable[[_Dataset], list[tuple]], schema: str
    ) -> DataFrame:
        actions = {
            path: partial(describe, dataset) for path, dataset in self._readable.items()
        }
        results = run_concurrently(self._spark, actions)
        rows = [
            (path, "ok", *row)
            for path, report_rows in results.items()
            for row in report_rows
        ]
        return create_literal_df(self._spark, [*rows, *self._faults], schema)


def _load_dataset(spark: SparkSession, path: str) -> _Dataset | str:
    if not storage.exists(spark, path):
        return "missing"
    try:
        df = parquet_scan(spark, path)
        float_cols = columns_of_type(df, DoubleType, FloatType)
        null_checks = [
            column(c).isNull() | (c in float_cols and F.isnan(column(c)))
            for c in df.columns
        ]
        row_count, *null_counts = df.agg(
            F.count("*"), *map(F.count_if, null_checks)
        ).first()
        return _Dataset(df, row_count, null_counts)
    except (PySparkException, Py4JJavaError) as error:
        error_match = re.search(rf"\[(?:{'|'.join(_READ_ERRORS)})\b.*", str(error))
        if error_match is None or "OutOfMemoryError" in str(error):
            raise
        logger.warning("cannot read %s: %s", path, error_match[0])
        return "unreadable"


def _summarize(dataset: _Dataset) -> list[tuple]:
    df = dataset.rows
    smiles_col = find_column(df, SMILES_COLUMN_ALIASES)
    label_col = find_column(df, LABEL_COLUMN_ALIASES)
    smiles_expr = (
        (column(smiles_col) if smiles_col else F.lit(None))
        .cast("string")
        .alias("smiles")
    )
    stats = (
        audit.preaggregate_by_structure(
            df.select(smiles_expr, audit.get_label_column(df))
        )
        .withColumn(
            "invalid", F.when(bond_arrays(F.col("smiles")).isNull(), F.col("rows"))
        )
        .agg(
            F.zeroifnull(F.sum("invalid")) if smiles_col else F.lit(None),
            *audit.label_summary_aggs("label"),
        )
        .first()
    )
    counts = dataset.row_count, len(df.columns), sum(dataset.null_counts)
    return [(*counts, smiles_col, label_col, *stats)]


def _describe_columns(dataset: _Dataset) -> list[tuple]:
    df = dataset.rows
    numeric_cols = columns_of_type(dataset.rows, NumericType)

    def format_preview(name: str) -> Column:
        if name in numeric_cols:
            return finite_or_null(column(name).cast("double"))
        return F.substring(column(name).cast("string"), 1, PREVIEW_CHARACTERS)

    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    head_df = df.filter(row_index < PREVIEW_ROWS).orderBy(file_path, row_index)
    preview_rows = head_df.select(*map(format_preview, df.columns)).take(PREVIEW_ROWS)
    report_rows = []
    for index, ((name, data_type), null_count) in enumerate(
        zip(df.dtypes, dataset.null_counts)
    ):
        values = [row[index] for row in preview_rows]
        preview = ([], values) if name in numeric_cols else (values, [])
        report_rows.append(
            (name, index + 1, data_type, dataset.row_count, null_count, *preview)
        )
    return report_rows


def _get_organism_column(rows: DataFrame) -> Column | None:
    name = find_column(rows, ["meta_organism"])
    return column(name).cast("string") if name else decode_one_hot(rows, "org")
