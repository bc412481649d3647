"""Change log processing: latest revisions, consensus diffs and daily quality metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import LABEL, REPLICATE_KEYS
from assayframe.functions.numeric import TOLERANCE
from assayframe.operators.cleaning import convert_units


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each measurement, breaking ties by highest `revision_id`.

    Uses an aggregate rather than a window, so it combines map-side and supports streaming.
    """
    latest_revision = F.max_by(F.struct(*revisions.columns), _revision_sort_key())
    return (
        revisions.groupBy("activity_id")
        .agg(latest_revision.alias("winner"))
        .select("winner.*")
    )


def get_newer_revisions(revisions: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each measurement's latest revision if `existing_df` has an older revision or none."""
    revised_df = existing_df.filter(F.isnotnull("revision_id"))
    applied_df = revised_df.select("activity_id", _revision_sort_key().alias("applied"))
    return (
        get_latest_revisions(revisions)
        .join(applied_df, "activity_id", "left")
        .filter(F.isnull("applied") | (_revision_sort_key() > F.col("applied")))
        .select(*revisions.columns)
    )


def diff_consensus(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = REPLICATE_KEYS
) -> DataFrame:
    """Return the groups that were `added`, `removed` or `relabelled` between two curated tables."""
    old_labels = old_df.select(*keys, F.col(LABEL).alias("old_label"))
    new_labels = new_df.select(*keys, F.col(LABEL).alias("new_label"))
    change_type = (
        F.when(F.isnull("old_label"), "added")
        .when(F.isnull("new_label"), "removed")
        .when(F.abs(F.col("new_label") - F.col("old_label")) > TOLERANCE, "relabelled")
    )
    return (
        old_labels.join(new_labels, list(keys), "full")
        .select(*keys, change_type.alias("change_type"), "old_label", "new_label")
        .filter(F.isnotnull("change_type"))
    )


def compute_daily_quality(revisions: DataFrame) -> DataFrame:
    """Count total, withdrawn, unconverted and labelled revisions per day, with the mean label."""
    is_not_withdrawn = ~F.col("withdrawn")
    label = F.when(is_not_withdrawn, F.col(LABEL))
    return (
        convert_units(revisions)
        .groupBy(F.col("revised_at").cast("date").alias("revision_day"))
        .agg(
            F.count("*").alias("revision_count"),
            F.count_if("withdrawn").alias("withdrawn_count"),
            F.count_if(is_not_withdrawn & F.isnull("value_molar")).alias(
                "unconverted_count"
            ),
            F.count(label).alias("labelled_count"),
            F.avg(label).alias("mean_label"),
        )
    )


def _revision_sort_key() -> Column:
    return F.struct("revised_at", "revision_id")
