"""Size estimation, repartitioning and joins that handle skewed keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.functions.columns import lookup
from assayframe.sources.scratch import materialize_buckets

SALT = "_salt"

# Spark's minimum scan split size, and the target input size for a compute-heavy task.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_HEAVY_SPLIT_BYTES = 1024 * 1024

# Rows take many times their on-disk size in a sort or hash table, and more if a join fans out.
# This is a safe on-disk input size for one such task.
_TASK_INPUT_BYTES = 4 * 1024 * 1024
_MAX_TASKS = 20_000
_UNKNOWN_BYTES = 2**63 - 1

# Each salt of a hot key targets an eighth of an average shuffle partition, with a minimum row
# count to justify replicating the key's dimension rows.
_SHARES_PER_PARTITION = 8
_SMALLEST_SHARE_ROWS = 100
_BUCKETS_PER_PARTITION = 256


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a plan's source tables; very large if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the plan's total input size is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count for a safe input size per task; 0 if the size is unknown."""
    total_bytes = sum(
        _UNKNOWN_BYTES if df.isStreaming else input_bytes(df) for df in dfs
    )
    return (
        min(total_bytes // _TASK_INPUT_BYTES, _MAX_TASKS)
        if total_bytes < _UNKNOWN_BYTES
        else 0
    )


def repartition_for_join(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition by the join keys into at least `tasks` partitions if that exceeds the core count.

    The other join side adopts an explicit partition count, and AQE does not coalesce it.
    """
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    # Spark drops a repartition to the session default if `df` was already joined on these keys.
    return df.repartition(max(tasks, get_shuffle_partitions(df) + 1), *keys)


def with_shuffle_hash_hint(dim_df: DataFrame, tasks: int) -> DataFrame:
    """Hint a shuffle hash join, so each task hashes only its own partition of the dimension.

    Without the hint, Spark sorts both sides, or broadcasts a large table after column pruning.
    Hash tables cannot spill, so the hint is skipped if the dimension is too large for `tasks`.
    """
    fits_in_memory = input_bytes(dim_df) < tasks * _TASK_INPUT_BYTES
    return dim_df.hint("shuffle_hash") if fits_in_memory else dim_df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a batch input across all cores if it is too small for Spark to split that far."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or input_bytes(df) >= num_cores * _SMALLEST_SPLIT_BYTES:
        return df
    return df.repartition(num_cores, key)


def repartition_for_compute(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition small rows for compute-heavy work, such as building graphs from SMILES.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partitions_by_size = min(
        input_bytes(df) // _HEAVY_SPLIT_BYTES, get_shuffle_partitions(df)
    )
    return df.repartition(
        max(partitions_by_size, estimate_num_partitions(df), num_cores), key
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeyDetector:
    """Lazily detects hot values in the given key columns, using a single scan.

    Rows are counted per hash bucket of each key, so the sizes of the shuffle and the collected
    result depend on the number of shuffle partitions rather than on key cardinality.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._df = df
        self._keys = keys
        self._partitions = get_shuffle_partitions(df)

    def salts(self, key: str) -> Column | None:
        """Return the salt count for each row's key value, or None if the key has no hot values."""
        salts_by_bucket = self._hot_buckets[key]
        return (
            F.coalesce(lookup(salts_by_bucket, self._bucket(key)), F.lit(1))
            if salts_by_bucket
            else None
        )

    def _bucket(self, key: str) -> Column:
        # Equal numbers of different types hash differently; cast so both join sides agree.
        key_hash = F.xxhash64(F.col(key).try_cast(self._df.schema[key].dataType))
        return F.pmod(key_hash, F.lit(self._partitions * _BUCKETS_PER_PARTITION)).cast(
            "int"
        )

    @cached_property
    def _hot_buckets(self) -> dict[str, dict[int, int]]:
        buckets = F.posexplode(F.array(*map(self._bucket, self._keys))).alias(
            "key", "bucket"
        )
        total_rows = F.sum("count").over(Window.partitionBy("key"))
        rows_per_salt = total_rows / (self._partitions * _SHARES_PER_PARTITION)
        num_salts = F.ceil(
            F.col("count") / F.greatest(rows_per_salt, F.lit(_SMALLEST_SHARE_ROWS))
        )
        bucket_counts = self._df.select(buckets).groupBy("key", "bucket").count()
        hot_buckets = {key: {} for key in self._keys}
        for row in (
            bucket_counts.withColumn("salts", num_salts).filter("salts > 2").collect()
        ):
            hot_buckets[self._keys[row.key]][row.bucket] = row.salts
        return hot_buckets


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = ("activity_id",),
    hot_keys: HotKeyDetector | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Run an inner, left or semi join: broadcast if the dimension is small, otherwise salted.

    The dimension must be a selection from its source tables, or a join of them on their keys, so
    that their size bounds its own. Streaming facts require `hot_keys` from a static table.
    """
    if can_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), key, how)
    return salted_join(fact_df, dim_df, key, how, spread_by, hot_keys, tasks)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = ("activity_id",),
    hot_keys: HotKeyDetector | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys to distribute their rows across tasks.

    AQE splits a skewed join only when both sides come directly from a shuffle, which is not the
    case if the dimension is itself a join. Each fact row's salt is a hash of its `spread_by`
    columns, so it is deterministic across task retries. Dimension rows of hot keys are
    replicated once per salt. Spark may still broadcast a side that turns out to be small.
    """
    num_salts = (hot_keys or HotKeyDetector(fact_df, key)).salts(key)
    return join_with_salts(fact_df, dim_df, key, num_salts, how, spread_by, tasks).drop(
        SALT
    )


def join_with_salts(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    num_salts: Column | None,
    how: str = "inner",
    spread_by: Sequence[str] = ("activity_id",),
    tasks: int = 0,
) -> DataFrame:
    """Join like `salted_join`, but keep any `SALT` so grouping by key and salt avoids a shuffle.

    If `tasks` exceeds the core count, the join runs in at least that many tasks. An existing
    `SALT` column in `dim_df` must come from `replicate_by_salt` with the same `num_salts`.
    """
    if num_salts is None:
        return _shuffle_join(fact_df, dim_df, [key], how, tasks)
    salted_df = fact_df.withColumn(SALT, F.pmod(F.hash(*spread_by), num_salts))
    replicated_df = (
        dim_df if SALT in dim_df.columns else replicate_by_salt(dim_df, num_salts)
    )
    return _shuffle_join(salted_df, replicated_df, [key, SALT], how, tasks)


def replicate_by_salt(dim_df: DataFrame, num_salts: Column | None) -> DataFrame:
    """Replicate each row once per `SALT` value of its key. No-op if there are no hot keys."""
    if num_salts is None:
        return dim_df
    return dim_df.withColumn(SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def _shuffle_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: list[str], how: str, tasks: int
) -> DataFrame:
    """Join on `keys`. For streams, bucket the dimension to avoid shuffling it every micro-batch."""
    if fact_df.isStreaming:
        dim_df = materialize_buckets(
            dim_df, "dimension", get_shuffle_partitions(fact_df), *keys
        )
    else:
        dim_df = repartition_for_join(dim_df, keys, tasks)
    return fact_df.join(dim_df, keys, how)
