"""Write a set of report tables."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assayframe.session import run_concurrently
from assayframe.sources.parquet import parquet_sink

logger = logging.getLogger(__name__)

Reports = Mapping[str, Callable[[], DataFrame]]


def write_reports(
    spark: SparkSession, reports: Reports, folder: str
) -> dict[str, DataFrame]:
    """Compute reports concurrently, write each to `folder/<name>` and return the written tables."""

    def write_report(name: str) -> DataFrame:
        return parquet_sink(reports[name](), f"{folder}/{name}")

    report_dfs = run_concurrently(
        spark, {name: partial(write_report, name) for name in reports}
    )
    logger.info("wrote %s to %s", ", ".join(report_dfs), folder)
    return report_dfs
