"""Reports on the rows retained by cleaning, by category, imputation stage, target and organism."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.defaults import (
    IMPUTATION_BINS,
    LABEL,
    OTHER,
    REPLICATE_KEYS,
    TOP_ORGANISMS,
)
from assayframe.functions.columns import record
from assayframe.functions.quality import (
    ACCEPTED,
    is_measure_type,
    outcome,
    passes_rules,
    rules_before,
)
from assayframe.operators.cleaning import clean_measurements, with_labels
from assayframe.operators.distributions import histogram
from assayframe.operators.flatten import flatten, join_assays
from assayframe.operators.ordering import add_row_number
from assayframe.operators.profile import frequent_values, value_counts
from assayframe.operators.projection import fill_missing_categories
from assayframe.operators.replicates import reconcile_replicates
from assayframe.operators.statistics import SUMMARY, describe_groups
from assayframe.sources.scratch import materialize
from assayframe.sources.tables import SourceTables

# The categorical column that each quality rule checks.
_RULE_COLUMNS = {
    "validity": "data_validity_comment",
    "type": "standard_type",
    "assay": "assay_type",
    "relation": "standard_relation",
    "duplicate": "potential_duplicate",
}

IMPUTATION_STAGES = ("raw", "converted", "imputed")


def category_counts(
    view: DataFrame, order_by: Sequence[str] = ("activity_id",)
) -> DataFrame:
    """Count and rank each rule's input values and the curated rows' confidence scores.

    Null counts as a category only for validity comments, where it means the row was not flagged.
    The view is computed once, materializing only the columns that the two counts need.
    """

    def to_category(name: str) -> Column:
        return record(column_name=F.lit(name), category=F.col(name).cast("string"))

    replicate_cols = *REPLICATE_KEYS, LABEL, "confidence_score", *order_by
    outcomes_df = with_labels(view).withColumn("outcome", outcome())
    required_cols = dict.fromkeys(["outcome", *_RULE_COLUMNS.values(), *replicate_cols])
    outcomes_df = materialize(outcomes_df.select(*required_cols), "judged")
    clean_df = outcomes_df.filter(F.col("outcome") == ACCEPTED).select(*replicate_cols)
    curated_df = reconcile_replicates(clean_df, order_by=order_by)
    rule_inputs = [
        F.when(~F.col("outcome").isin(*rules_before(rule)), to_category(name))
        for rule, name in _RULE_COLUMNS.items()
    ]
    categories_df = (
        outcomes_df.select(F.inline(F.array(*rule_inputs)))
        .union(curated_df.select(F.inline(F.array(to_category("confidence_score")))))
        .filter(
            F.isnotnull("category")
            | (F.col("column_name") == _RULE_COLUMNS["validity"])
        )
    )
    counts_df = value_counts(categories_df, "column_name", "category", dropna=False)
    frequency_order = [F.desc("row_count"), F.asc_nulls_last("category")]
    return add_row_number(counts_df, "column_name", frequency_order, "category_rank")


def frequent_measure_types(view: DataFrame, min_count: int = 1000) -> DataFrame:
    """Return the frequent measure types in the type rule's input, and whether each is accepted."""
    eligible_df = view.filter(passes_rules(*rules_before("type")))
    frequent_df = frequent_values(eligible_df, "standard_type", min_count)
    return frequent_df.withColumn("is_accepted", is_measure_type())


def labels_by_stage(view: DataFrame) -> DataFrame:
    """Return the `label` of each exact measurement at every imputation `stage` it reaches.

    `raw` has the reported labels, `converted` those of the rows with a molar value, and `imputed`
    the same rows after missing labels are derived from that value.
    """

    def stage_struct(name: str, label_col: str) -> Column:
        return record(stage=F.lit(name), label=F.col(label_col))

    is_converted = F.isnotnull("value_molar")
    stages = F.array(
        stage_struct("raw", "potency_value"),
        F.when(is_converted, stage_struct("converted", "potency_value")),
        F.when(is_converted, stage_struct("imputed", LABEL)),
    )
    exact_df = with_labels(view.filter(passes_rules(*rules_before("value"))))
    return exact_df.select(F.inline(stages)).filter(F.isnotnull("stage"))


def imputation_audit(view: DataFrame) -> DataFrame:
    """Return missing and recovered label counts and label statistics for each stage."""
    stats_df = describe_groups(labels_by_stage(view), "stage", LABEL)
    stages_df = fill_missing_categories(
        stats_df, "stage", IMPUTATION_STAGES, zeros=["row_count", "value_count"]
    )
    baseline_window = Window.partitionBy(F.col("stage") == "raw")
    return stages_df.select(
        "stage",
        "row_count",
        (F.col("row_count") - F.col("value_count")).alias("missing_count"),
        (F.col("value_count") - F.min("value_count").over(baseline_window)).alias(
            "recovered_count"
        ),
        *SUMMARY,
    )


def imputation_histograms(view: DataFrame, bins: int = IMPUTATION_BINS) -> DataFrame:
    """Compute label histograms before and after imputation."""
    labels_df = materialize(
        labels_by_stage(view).filter(F.col("stage") != "converted"), "labels"
    )
    return histogram(labels_df, LABEL, bins, by="stage").drop("mean")


def target_yield(tables: SourceTables) -> DataFrame:
    """Count each target's measurements, and summarize its clean rows, molecules and labels."""
    clean_df = clean_measurements(flatten(tables, components=None)).select(
        "tid", "molregno", LABEL
    )
    clean_df = materialize(clean_df, "clean")
    activity_counts = (
        join_assays(tables.activities, tables.assays).groupBy("tid").count()
    )
    molecule_counts = clean_df.groupBy("tid").agg(
        F.count_distinct("molregno").alias("molecule_count")
    )
    return (
        tables.target_dictionary.join(activity_counts, "tid", "left")
        .join(molecule_counts, "tid", "left")
        .join(describe_groups(clean_df, "tid", LABEL), "tid", "left")
        .select(
            "tid",
            F.col("pref_name").alias("target_name"),
            F.col("organism").alias("target_organism"),
            F.zeroifnull("count").alias("activity_count"),
            F.zeroifnull("value_count").alias("clean_count"),
            F.zeroifnull("molecule_count").alias("molecule_count"),
            F.col("minimum").alias("min_label"),
            F.col("median").alias("median_label"),
            F.col("maximum").alias("max_label"),
        )
    )


def rank_organisms(
    curated_df: DataFrame, by: str = "scope", n: int = TOP_ORGANISMS
) -> DataFrame:
    """Rank each group's organisms by row count, and show which are encoded as `Other`."""
    counts_df = value_counts(curated_df, by, "organism")
    ranked_df = add_row_number(
        counts_df, by, [F.desc("row_count"), "organism"], "organism_rank"
    )
    organism_group = F.when(F.col("organism_rank") <= n, F.col("organism")).otherwise(
        OTHER
    )
    return ranked_df.withColumn("organism_group", organism_group)
