"""Exploratory analysis of a raw export: builds a model table and reports on each pipeline stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import (
    CORRELATION_COLUMNS,
    DUMP_PRUNING_CANDIDATES,
    LABEL,
    REPLICATE_KEYS,
    SMILES,
)
from assayframe.functions.quality import passes_rules, rules_before
from assayframe.operators import yields
from assayframe.operators.boosting import fit_potency_model, model_inputs
from assayframe.operators.cleaning import clean_measurements, filter_validity
from assayframe.operators.correlation import (
    correlation_matrix,
    encoded_correlation_matrix,
)
from assayframe.operators.features import (
    FeatureModel,
    get_feature_columns,
    fit_features,
)
from assayframe.operators.outliers import (
    extreme_molecules,
    flag_outliers,
    iqr_outlier_report,
)
from assayframe.operators.profile import completeness_report, count_where, shape_summary
from assayframe.operators.replicates import conflict_members
from assayframe.operators.scopes import UNFILTERED_SCOPE
from assayframe.operators.statistics import (
    describe_numeric,
    describe_text,
    label_summary,
)
from assayframe.plans.curation import Curation, curate
from assayframe.plans.reports import Reports, write_reports
from assayframe.session import run_concurrently
from assayframe.sources.dump import load_dump_files
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.schemas import DUMP_COLUMNS
from assayframe.sources.scratch import create_literal_df

# An export may contain duplicate measurement ids, so the record position breaks ties.
DUMP_ORDER = ("activity_id", "record_id")
_PASSTHROUGH_COLUMNS = (
    "activity_id",
    "registry_id",
    SMILES,
    "standard_value",
    *DUMP_PRUNING_CANDIDATES,
)


@dataclass(frozen=True)
class Exploration:
    """An export's typed rows, their curation result and the feature model fitted on it."""

    measurements: DataFrame
    curation: Curation
    model: FeatureModel

    @classmethod
    def of(cls, measurements: DataFrame) -> "Exploration":
        """Curate an export's typed rows and fit features with the population standard deviation."""
        tagged_df = measurements.withColumn("scope", F.lit(UNFILTERED_SCOPE.name))
        curation = curate(tagged_df, _PASSTHROUGH_COLUMNS, DUMP_ORDER)
        model = fit_features(
            curation.consensus, DUMP_PRUNING_CANDIDATES, population=True
        )
        return cls(measurements, curation, model)

    def model_table(self) -> DataFrame:
        """Return one pruned, scaled, encoded row per group, with keys but no temporary columns."""
        encoded_df = self.model.transform(self.curation.consensus, keep_source=True)
        feature_cols = get_feature_columns(encoded_df)
        return encoded_df.select(
            *REPLICATE_KEYS, "registry_id", SMILES, LABEL, *feature_cols
        )

    def stage_counts(self) -> DataFrame:
        """Return the remaining and removed row counts for each cleaning stage."""
        return self.curation.stage_counts([UNFILTERED_SCOPE.name]).drop("scope")

    def reports(self) -> Reports:
        """Return the reports as lazily evaluated callables, keyed by name."""
        raw_df = self.measurements.drop("record_id")
        curated_df = self.curation.consensus
        valid_df = filter_validity(raw_df)
        retained_cols = [
            name for name in CORRELATION_COLUMNS if name not in self.model.pruned
        ]
        spark = raw_df.sparkSession
        return {
            "feature_importance": lambda: fit_potency_model(
                model_inputs(curated_df)
            ).ranking(spark),
            "stage_counts": self.stage_counts,
            "category_counts": lambda: yields.category_counts(
                self.measurements, DUMP_ORDER
            ),
            "frequent_measure_types": lambda: yields.frequent_measure_types(raw_df),
            "describe_numeric": lambda: describe_numeric(valid_df),
            "describe_text": lambda: describe_text(valid_df),
            "completeness_report": lambda: completeness_report(valid_df),
            "imputation_audit": lambda: yields.imputation_audit(raw_df),
            "imputation_histograms": lambda: yields.imputation_histograms(raw_df),
            "conflict_members": lambda: conflict_members(clean_measurements(raw_df)),
            "correlation_matrix": lambda: correlation_matrix(
                curated_df, CORRELATION_COLUMNS
            ),
            "encoded_correlation_matrix": lambda: encoded_correlation_matrix(
                self.model.encoding.transform(curated_df), retained_cols
            ),
            "outlier_report": lambda: iqr_outlier_report(curated_df),
            "extreme_molecules": lambda: extreme_molecules(curated_df),
        }


def build_model_table(measurements: DataFrame, output_dir: str) -> DataFrame:
    """Write an export's `model_table` with reports on its stages, shape, nulls and label range."""
    exploration = Exploration.of(measurements)
    table = exploration.model_table()
    outputs = {
        "model_table": lambda: table,
        "stage_counts": exploration.stage_counts,
        "shape_summary": lambda: shape_summary(table),
        "completeness_report": lambda: completeness_report(table),
        "label_summary": lambda: label_summary(table),
    }
    return write_reports(measurements.sparkSession, outputs, output_dir)["model_table"]


def profile_dataset(measurements: DataFrame, output_dir: str) -> DataFrame:
    """Write all reports for an export's materialized rows and return the summary metrics."""
    spark = measurements.sparkSession
    exploration = Exploration.of(measurements)
    results = run_concurrently(
        spark,
        {
            "reports": lambda: write_reports(spark, exploration.reports(), output_dir),
            "figures": lambda: _compute_extra_metrics(exploration),
        },
    )
    reports = results["reports"]
    extra_metrics = results["figures"]
    stage_counts = dict(reports["stage_counts"].select("stage", "rows_left").collect())
    metrics = {
        "loaded_rows": stage_counts["joined"],
        "recovered_labels": reports["imputation_audit"]
        .agg(F.sum("recovered_count"))
        .first()[0],
        "clean_rows": stage_counts["label"],
        "replicate_groups": stage_counts["grouped"],
        "conflicting_groups": stage_counts["grouped"] - stage_counts["reconciled"],
        "final_rows": stage_counts["reconciled"],
        "pruned_columns": len(exploration.model.pruned),
        "indicator_columns": sum(
            map(len, exploration.model.encoding.vocabularies.values())
        ),
        **extra_metrics,
    }
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    summary_df = create_literal_df(spark, rows, "metric string, metric_value double")
    return parquet_sink(summary_df, f"{output_dir}/headline")


def profile_files(
    spark: SparkSession, path: str, output_dir: str, crlf: bool = False
) -> DataFrame:
    """Strictly parse CSV files into `measurements` and `quarantine`, and profile `measurements`."""
    measurements = load_dump_files(spark, path, output_dir, crlf).measurements
    record_id = F.struct("file", "first_line").alias("record_id")
    return profile_dataset(measurements.select(record_id, *DUMP_COLUMNS), output_dir)


def _compute_extra_metrics(exploration: Exploration) -> dict[str, float | None]:
    curated_df = exploration.curation.consensus
    is_ic50 = passes_rules(*rules_before("type")) & (F.col("standard_type") == "IC50")
    return {
        **count_where(exploration.measurements, ic50_rows=is_ic50).first().asDict(),
        **count_where(flag_outliers(curated_df), outlier_rows=F.col("is_outlier"))
        .first()
        .asDict(),
        **label_summary(curated_df).first().asDict(),
    }
