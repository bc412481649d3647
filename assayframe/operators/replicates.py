"""Replicates: repeated measurements of one structure, target, organism, measure and format.

All statistics here use map-side partial aggregation, so even a skewed group with a third of the
rows sends only one row per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import (
    CONFLICT_STDDEV_THRESHOLD,
    LABEL,
    REPLICATE_KEYS,
    SMILES,
    COLOCATION_KEY,
    UNKNOWN,
)
from assayframe.functions.columns import quoted
from assayframe.functions.numeric import TOLERANCE, snap_to_zero
from assayframe.operators.ordering import top_k_rows
from assayframe.operators.partitioning import SALT
from assayframe.operators.projection import find_column

_KEY_FALLBACKS = {"standard_inchi_key": SMILES, "target_name": "tid"}


def resolve_replicate_keys(df: DataFrame) -> list[str]:
    """Return the replicate grouping keys available in `df`.

    Falls back to SMILES if the InChIKey column is missing, and to the target ID if the target
    name column is missing. Other missing keys are omitted.
    """
    resolved = (
        find_column(df, [key, _KEY_FALLBACKS.get(key, key)]) for key in REPLICATE_KEYS
    )
    return [key for key in resolved if key is not None]


def fill_null_keys(
    df: DataFrame, keys: Sequence[str], value: str = UNKNOWN
) -> DataFrame:
    """Replace nulls in string grouping keys with a placeholder."""
    return df.fillna(value, list(keys))


def first_non_null(col_name: str, order_by: Sequence[str] = ("activity_id",)) -> Column:
    """Aggregate a column to its first non-null value in the given order, keeping its name."""
    value = quoted(col_name)
    sort_keys = ", ".join(map(quoted, order_by))
    # `min_by` skips the rows whose ordering value is null.
    return F.expr(
        f"min_by({value}, IF({value} IS NULL, NULL, ({sort_keys}))) AS {value}"
    )


def is_conflicting(
    stddev: Column, threshold: float = CONFLICT_STDDEV_THRESHOLD
) -> Column:
    """Check whether `stddev` exceeds `threshold`. False for a single label (null `stddev`)."""
    return F.coalesce(stddev > threshold + TOLERANCE, F.lit(False))


def flag_conflicts(
    stats_df: DataFrame, threshold: float = CONFLICT_STDDEV_THRESHOLD
) -> DataFrame:
    """Set `is_conflict` from each group's `sd_label`."""
    return stats_df.withColumn(
        "is_conflict", is_conflicting(F.col("sd_label"), threshold)
    )


def replicate_stats(
    clean_df: DataFrame,
    keys: Sequence[str] = REPLICATE_KEYS,
    aggregates: Sequence[Column] = (),
    threshold: float = CONFLICT_STDDEV_THRESHOLD,
) -> DataFrame:
    """Compute `row_count`, `mean_label`, `sd_label`, the `aggregates` and `is_conflict` per group.

    Rows flagged with `COLOCATION_KEY` during flattening are aggregated without a shuffle.
    """

    def aggregate_groups(df: DataFrame, *extra_keys: Column) -> DataFrame:
        return df.groupBy(*keys, *extra_keys).agg(
            F.count("*").alias("row_count"),
            F.avg(LABEL).alias("mean_label"),
            snap_to_zero(F.stddev_samp(LABEL), below=1e-6).alias("sd_label"),
            *aggregates,
        )

    filled_df = fill_null_keys(clean_df, keys)
    if COLOCATION_KEY not in clean_df.columns or "standard_inchi_key" not in keys:
        return flag_conflicts(aggregate_groups(filled_df), threshold)
    # Adding the join keys does not split these groups, but lets Spark skip the shuffle.
    join_keys = {
        f"_by_{name}": name for name in ("molregno", SALT) if name in clean_df.columns
    }
    colocated_df = aggregate_groups(
        filled_df.filter(COLOCATION_KEY),
        *[F.col(c).alias(alias) for alias, c in join_keys.items()],
    )
    shuffled_df = aggregate_groups(filled_df.filter(~F.col(COLOCATION_KEY)))
    return flag_conflicts(
        colocated_df.drop(*join_keys).unionByName(shuffled_df), threshold
    )


def select_consensus(stats_df: DataFrame) -> DataFrame:
    """Return the non-conflicting groups, with their mean as `label`."""
    consensus_df = stats_df.filter(~F.col("is_conflict")).drop(
        "sd_label", "is_conflict"
    )
    return consensus_df.withColumnRenamed("mean_label", LABEL)


def join_consensus(
    representatives_df: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str] = REPLICATE_KEYS,
) -> DataFrame:
    """Join consensus labels from precomputed (e.g. streaming) statistics onto one row per group.

    The rows of conflicting groups are dropped.
    """
    return representatives_df.drop(LABEL).join(
        select_consensus(stats_df).select(*keys, LABEL), list(keys)
    )


def reconcile_replicates(
    clean_df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[str] = ("activity_id",),
    threshold: float = CONFLICT_STDDEV_THRESHOLD,
) -> DataFrame:
    """Merge each group into one row and remove the conflicting groups, in a single shuffle.

    The label is the group's mean, and each other column takes its own first non-null value.
    Spark prunes the aggregates of any columns that the caller later drops.
    """
    keys = keys or resolve_replicate_keys(clean_df)
    excluded_cols = *keys, LABEL, COLOCATION_KEY, SALT
    aggregates = [
        first_non_null(c, order_by) for c in clean_df.columns if c not in excluded_cols
    ]
    return select_consensus(replicate_stats(clean_df, keys, aggregates, threshold))


def top_conflicts(
    stats_df: DataFrame,
    keys: Sequence[str] = REPLICATE_KEYS,
    k: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` conflicting groups by standard deviation, ranked in `conflict_rank`."""
    order_by = [F.round("sd_label", 9).desc(), *keys]
    return top_k_rows(
        stats_df.filter("is_conflict"), order_by, k, by, place="conflict_rank"
    )


def conflict_members(
    clean_df: DataFrame, keys: Sequence[str] = REPLICATE_KEYS, k: int = 3
) -> DataFrame:
    """Return the measurements in the top `k` conflicting groups. Only their keys are broadcast."""
    conflict_keys_df = top_conflicts(replicate_stats(clean_df, keys), keys, k).select(
        "conflict_rank", *keys
    )
    members_df = fill_null_keys(clean_df, keys).join(
        F.broadcast(conflict_keys_df), list(keys)
    )
    return members_df.select(
        "conflict_rank", *keys, "activity_id", "standard_value", LABEL
    )


def check_conflicts_without_fanout(
    clean_df: DataFrame, keys: Sequence[str] = REPLICATE_KEYS
) -> DataFrame:
    """Recompute conflicts counting each measurement once, and flag groups whose result changes.

    Join fan-out duplicates the measurements of multi-component targets, lowering their standard
    deviation. The input must have the `is_repeat` flag added by `mark_repeated_components`.
    """
    deduplicated_label = F.when(F.col("is_repeat"), None).otherwise(F.col(LABEL))
    labelled_df = clean_df.withColumn("label_once", deduplicated_label)
    aggregates = [
        F.count("label_once").alias("activity_count"),
        F.avg("label_once").alias("mean_once"),
        is_conflicting(F.stddev_samp("label_once")).alias("conflicts_once"),
    ]
    return replicate_stats(labelled_df, keys, aggregates).select(
        *keys,
        "row_count",
        "activity_count",
        F.col("mean_once").alias("mean_label"),
        F.col("conflicts_once").alias("is_conflict"),
        (F.col("conflicts_once") != F.col("is_conflict")).alias("verdict_changed"),
    )


def find_mixed_groups(
    clean_df: DataFrame, keys: Sequence[str] = REPLICATE_KEYS
) -> DataFrame:
    """Return groups that contain multiple targets or molecules due to colliding or null keys."""
    distinct_count_cols = {
        "target_count": "tid",
        "molecule_count": "molregno",
        "smiles_count": SMILES,
    }
    aggregates = [
        F.count_distinct(source).alias(name)
        for name, source in distinct_count_cols.items()
    ]
    return (
        replicate_stats(clean_df, keys, aggregates)
        .filter(F.greatest("target_count", "molecule_count") > 1)
        .select(*keys, "row_count", "is_conflict", *distinct_count_cols)
    )
