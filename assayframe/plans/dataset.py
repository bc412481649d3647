"""The dataset job: builds a training-ready Parquet dataset from the source tables."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import (
    CATEGORICAL_COLUMNS,
    DESCRIPTORS,
    LABEL,
    PRUNING_CANDIDATES,
    REPLICATE_KEYS,
    SMILES,
)
from assayframe.operators.encoding import MAX_INDICATORS
from assayframe.operators.features import (
    FeatureModel,
    get_feature_columns,
    fit_features,
)
from assayframe.operators.flatten import filter_exact_concentrations, flatten
from assayframe.operators.graphs import GraphBuilder, attach_graphs, written_documents
from assayframe.operators.ordering import limit_rows
from assayframe.operators.replicates import top_conflicts
from assayframe.operators.scopes import SCOPES, Scope
from assayframe.plans.curation import Curation, curate, prejudge
from assayframe.session import run_concurrently
from assayframe.sources.jdbc import Database, read_database_tables
from assayframe.sources.parquet import dataset_sink
from assayframe.sources.tables import SourceTables

logger = logging.getLogger(__name__)

FEATURE_MODES = ("WITH_METADATA", "GRAPH_ONLY")
GRAPH_ONLY_COLUMNS = (SMILES, "target", "graph_data")


@dataclass(frozen=True)
class Variant:
    """A dataset variant: a scope, with or without tabular features alongside the graph."""

    scope: Scope
    feature_mode: str

    def __post_init__(self) -> None:
        if self.feature_mode not in FEATURE_MODES:
            raise ValueError(
                f"feature mode must be one of {FEATURE_MODES}, not {self.feature_mode!r}"
            )

    @property
    def has_metadata(self) -> bool:
        """Whether the dataset has descriptors and indicators."""
        return self.feature_mode == "WITH_METADATA"

    @property
    def name(self) -> str:
        """The scope's name, followed by `_meta` or `_graph`."""
        return f"{self.scope.name}_{'meta' if self.has_metadata else 'graph'}"

    @property
    def carried(self) -> tuple[str, ...]:
        """The passthrough columns that replicate reconciliation must keep for this dataset."""
        return (
            (SMILES, "registry_id", *PRUNING_CANDIDATES)
            if self.has_metadata
            else (SMILES,)
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The curated table columns required to build this dataset."""
        metadata = (
            ("registry_id", *DESCRIPTORS, *CATEGORICAL_COLUMNS)
            if self.has_metadata
            else ()
        )
        return SMILES, LABEL, *metadata


VARIANTS = tuple(Variant(scope, mode) for scope in SCOPES for mode in FEATURE_MODES)


@dataclass(frozen=True)
class DatasetBuildResult:
    """A written dataset and its build metrics."""

    rows: DataFrame
    report: dict[str, Any]


def capped_extract(view: DataFrame, max_rows: int) -> DataFrame:
    """Extract the first `max_rows` rows, ordered deterministically by measurement and organism."""
    extracted_df = filter_exact_concentrations(view)
    return limit_rows(
        extracted_df, max_rows, "activity_id", then_by=[F.asc_nulls_last("organism")]
    )


def select_features(rows: DataFrame, model: FeatureModel | None) -> DataFrame:
    """Project curated rows to the dataset schema: structure, `target`, graph and model features."""
    labelled_df = rows.withColumnRenamed(LABEL, "target")
    if model is None:
        return labelled_df.select(*GRAPH_ONLY_COLUMNS)
    features_df = model.transform(labelled_df)
    return features_df.select(
        *GRAPH_ONLY_COLUMNS, "registry_id", *get_feature_columns(features_df)
    )


def build_dataset(
    tables: SourceTables,
    output_path: str,
    target: str = "ALL",
    organism_scope: str = "HUMAN",
    feature_mode: str = "WITH_METADATA",
    graphs: GraphBuilder = written_documents,
    max_indicators: int = MAX_INDICATORS,
) -> DatasetBuildResult:
    """Curate one scope and write it to `output_path`, overwriting any existing data.

    Features are fitted on all curated rows before dropping those for which `graphs` returns no
    document. Exceeding `max_indicators` indicator columns raises an error instead of truncating.
    """
    if not output_path:
        raise ValueError("an output path is required")
    variant = Variant(Scope(target, organism_scope), feature_mode)

    view = flatten(prejudge(tables), [variant.scope], for_grouping=True)
    curation = curate(view, variant.carried)
    steps = {
        "written": lambda: _write(
            curation.consensus, variant, graphs, max_indicators, output_path
        ),
        "report": lambda: _build_curation_report(curation, variant.scope),
    }
    results = run_concurrently(view.sparkSession, steps)
    (written_df, model), report = results["written"], results["report"]
    report["rows_left"]["graph"] = written_df.count()
    if model is not None:
        report["pruned_columns"] = list(model.pruned)
        report["top_organisms"] = model.encoding.top_organisms
    for section, metrics in report.items():
        logger.info("%s: %s %s", variant.name, section, metrics)
    return DatasetBuildResult(written_df, report)


def build_dataset_from_database(
    spark: SparkSession,
    database: Database,
    output_path: str,
    target: str = "ALL",
    organism_scope: str = "HUMAN",
    **choices: Any,
) -> DatasetBuildResult:
    """Run `build_dataset` on a database, fetching only the data relevant to the scope."""
    tables = read_database_tables(spark, database, Scope(target, organism_scope))
    row_counts = run_concurrently(
        spark, {name: df.count for name, df in vars(tables).items()}
    )
    logger.info("rows fetched %s", row_counts)
    result = build_dataset(tables, output_path, target, organism_scope, **choices)
    return DatasetBuildResult(
        result.rows, {"rows_fetched": row_counts, **result.report}
    )


def _write(
    curated_df: DataFrame,
    variant: Variant,
    graphs: GraphBuilder,
    max_indicators: int,
    path: str,
) -> tuple[DataFrame, FeatureModel | None]:
    def fit_model() -> FeatureModel | None:
        if not variant.has_metadata:
            return None
        return fit_features(curated_df, max_indicators=max_indicators)

    group_hash = F.hash(*REPLICATE_KEYS).alias("group")
    df = curated_df.select(group_hash, *variant.inputs)
    steps = {
        "rows": lambda: attach_graphs(df, graphs, spread_by=["group"]),
        "model": fit_model,
    }
    results = run_concurrently(curated_df.sparkSession, steps)
    return dataset_sink(select_features(**results), path), results["model"]


def _build_curation_report(curation: Curation, scope: Scope) -> dict[str, Any]:
    stages = sorted(curation.stage_counts([scope.name]).collect())
    conflicts_df = top_conflicts(curation.groups).select(
        *REPLICATE_KEYS, "row_count", "sd_label"
    )
    return {
        "rows_left": {row.stage: row.rows_left for row in stages},
        "worst_conflicts": [row.asDict() for row in conflicts_df.collect()],
    }
