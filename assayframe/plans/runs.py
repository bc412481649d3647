"""Build all dataset variants in one pass over the sources, into a dated folder with a manifest."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import CATEGORICAL_COLUMNS, LABEL, REPLICATE_KEYS, SMILES
from assayframe.operators.cleaning import clean_measurements
from assayframe.operators.encoding import MAX_INDICATORS
from assayframe.operators.features import fit_features
from assayframe.operators.flatten import flatten
from assayframe.operators.graphs import (
    GraphBuilder,
    group_by_structure,
    compute_graph_totals,
    explode_structure_groups,
    written_documents,
)
from assayframe.operators.projection import fill_missing_categories
from assayframe.operators.replicates import reconcile_replicates
from assayframe.plans.audit import stack
from assayframe.plans.dataset import VARIANTS, Variant, select_features
from assayframe.session import run_concurrently
from assayframe.sources import storage
from assayframe.sources.parquet import dataset_sink, parquet_scan
from assayframe.sources.run_folders import ManifestEntry, Manifest, run_folder
from assayframe.sources.scratch import materialize
from assayframe.sources.tables import SourceTables

logger = logging.getLogger(__name__)

T = TypeVar("T")
Sink = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class VariantResult:
    """The result of a variant build: `built` or `kept` with its stored rows, or `failed`.

    For a built variant, `rejects` holds the curated rows with no graph; `status` gives the reason.
    """

    variant: Variant
    action: str
    rows: DataFrame | None = None
    rejects: DataFrame | None = None
    error: Exception | None = None


class RunFailedError(RuntimeError):
    """Some variants failed after a retry. The others are complete and are reused on resume."""

    def __init__(self, results: Sequence[VariantResult]) -> None:
        self.outcomes = results
        super().__init__(
            f"failed variants: {[r.variant.name for r in results if r.error]}"
        )


def dataset_path(run_time: datetime, variant: Variant) -> str:
    """Return a dataset's path relative to the output root."""
    return f"{run_folder(run_time)}/{variant.name}.parquet"


def build_variants(
    tables: SourceTables,
    root: str,
    run_time: datetime,
    variants: Sequence[Variant] = VARIANTS,
    resume: bool = False,
    sink: Sink = dataset_sink,
    graphs: GraphBuilder = written_documents,
    max_indicators: int = MAX_INDICATORS,
) -> list[VariantResult]:
    """Write or overwrite the variants in the run folder. With `resume`, skip committed ones.

    All variants share one extraction and one graph per structure, while grouping and feature
    fitting are done per scope. A failed variant is retried once and never stops the others;
    `RunFailedError` is raised after all have finished.
    """
    spark = tables.activities.sparkSession
    paths = {
        variant: f"{root}/{dataset_path(run_time, variant)}" for variant in variants
    }
    pending = [
        v for v in variants if not (resume and storage.is_committed(spark, paths[v]))
    ]
    if pending:
        Manifest(spark, f"{root}/{run_folder(run_time)}").withdraw(
            [v.name for v in pending]
        )
        curated_df, graphs_df = _retry_once(
            "curation", partial(_materialize_shared_inputs, tables, pending, graphs)
        )

    def build_variant(variant: Variant) -> VariantResult:
        in_scope = F.col("scope") == variant.scope.name
        model = None
        if variant.has_metadata:
            model = fit_features(
                curated_df.filter(in_scope), max_indicators=max_indicators
            )
        scoped_df = graphs_df.filter(F.array_contains("rows.scope", variant.scope.name))
        written_df = sink(
            select_features(
                explode_structure_groups(scoped_df).filter(in_scope), model
            ),
            paths[variant],
        )
        rejected_df = scoped_df.filter(F.col("status") != "valid").select(
            SMILES, "status", F.inline("rows")
        )
        return VariantResult(variant, "built", written_df, rejected_df.filter(in_scope))

    def build_or_load(variant: Variant) -> VariantResult:
        try:
            if variant in pending:
                return _retry_once(variant.name, partial(build_variant, variant))
            return VariantResult(variant, "kept", parquet_scan(spark, paths[variant]))
        except Exception as error:
            logger.exception("giving up on %s", variant.name)
            return VariantResult(variant, "failed", error=error)

    results_by_variant = run_concurrently(
        spark, {variant: partial(build_or_load, variant) for variant in variants}
    )
    results = [results_by_variant[variant] for variant in variants]
    if errors := [result.error for result in results if result.error]:
        raise RunFailedError(results) from errors[0]
    return results


def publish_run(
    tables: SourceTables,
    root: str,
    run_time: datetime,
    variants: Sequence[Variant] = VARIANTS,
    **choices: Any,
) -> DataFrame:
    """Run `build_variants`, then publish and return the manifest of completed variants."""
    spark = tables.activities.sparkSession
    try:
        results = build_variants(tables, root, run_time, variants, **choices)
    except RunFailedError as error:
        _publish_manifest(spark, root, run_time, error.outcomes)
        raise
    return _publish_manifest(spark, root, run_time, results)


def summarize_graph_results(built_results: Sequence[VariantResult]) -> DataFrame:
    """Return each variant's row count, rejected row counts by reason, and graph totals."""
    written_df = stack(
        {r.variant.name: r.rows for r in built_results},
        lambda df: df["target", "graph_data"],
    )
    rejected_df = stack(
        {r.variant.name: r.rejects for r in built_results},
        lambda df: df.select("status"),
    )
    totals_df = compute_graph_totals(written_df)
    status = F.col("status")
    summary_df = (
        totals_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(F.col("dataset_name").alias("variant"))
        .agg(
            F.count("target").alias("row_count"),
            F.avg("target").alias("mean_target"),
            F.count_if(status.isin("missing", "invalid")).alias("unreadable_rows"),
            F.count_if(status == "bad_valence").alias("bad_valence_rows"),
            F.count_if(status == "not_aromatic").alias("not_aromatic_rows"),
            *[
                F.sum(name).alias(name)
                for name in totals_df.columns
                if name not in written_df.columns
            ],
        )
    )
    count_cols = [
        name for name, data_type in summary_df.dtypes if data_type == "bigint"
    ]
    return fill_missing_categories(
        summary_df, "variant", [r.variant.name for r in built_results], zeros=count_cols
    )


def _materialize_shared_inputs(
    tables: SourceTables, variants: Sequence[Variant], graphs: GraphBuilder
) -> tuple[DataFrame, DataFrame]:
    """Materialize the curated rows of all scopes, both flat and grouped by structure with graphs."""
    scopes = list(dict.fromkeys(variant.scope for variant in variants))
    widest_variant = max(variants, key=lambda variant: variant.has_metadata)
    cleaned_df = clean_measurements(flatten(tables, scopes, for_grouping=True))
    consensus_df = reconcile_replicates(cleaned_df, [*REPLICATE_KEYS, "scope"])
    projected_df = consensus_df.select(
        "scope", "activity_id", LABEL, *CATEGORICAL_COLUMNS, *widest_variant.carried
    )
    # Keep a molecule's rows adjacent across scopes so they compress well in files and shuffles.
    curated_df = materialize(projected_df, "curated", compact=True)
    grouped_df = group_by_structure(
        curated_df.select("scope", "activity_id", *widest_variant.inputs)
    )
    graphs_df = graphs(grouped_df, SMILES).select(
        SMILES, "status", "graph_data", "rows"
    )
    return curated_df, materialize(graphs_df, "graphs", compact=True)


def _retry_once(action_name: str, action: Callable[[], T]) -> T:
    try:
        return action()
    except Exception:
        logger.warning("%s failed and is tried once more", action_name, exc_info=True)
        return action()


def _publish_manifest(
    spark: SparkSession, root: str, run_time: datetime, results: Sequence[VariantResult]
) -> DataFrame:
    row_counts = run_concurrently(
        spark, {r.variant: r.rows.count for r in results if not r.error}
    )
    entries = [
        ManifestEntry(
            variant=variant.name,
            target_scope=variant.scope.target,
            organism_scope=variant.scope.organism_scope,
            feature_mode=variant.feature_mode,
            uri=f"dataset://{variant.name}",
            path=dataset_path(run_time, variant),
            row_count=row_count,
        )
        for variant, row_count in row_counts.items()
    ]
    return Manifest(spark, f"{root}/{run_folder(run_time)}").announce(entries)
