"""Fitted transformers that turn a curated table into model features."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from assayframe.defaults import DESCRIPTORS, OTHER, PRUNING_CANDIDATES, TOP_ORGANISMS
from assayframe.operators.correlation import Redundancy, find_redundant_columns
from assayframe.operators.encoding import (
    MAX_INDICATORS,
    bucket_top_n,
    fit_vocabularies,
    indicator_columns,
    one_hot,
)
from assayframe.operators.profile import top_categories
from assayframe.operators.scaling import (
    ScalingParams,
    apply_scaling,
    fit_scaling_params,
)
from assayframe.session import run_concurrently
from assayframe.sources.scratch import create_literal_df


@dataclass(frozen=True)
class CategoricalEncoding:
    """A fitted one-hot encoding: the most frequent organisms and each column's vocabulary."""

    top_organisms: list[str]
    vocabularies: dict[str, list[str]]

    def transform(self, curated: DataFrame, keep_source: bool = False) -> DataFrame:
        """Append the indicator columns. Out-of-vocabulary values are encoded as all zeros."""
        bucketed = bucket_top_n(curated, "organism", self.top_organisms)
        return one_hot(bucketed, self.vocabularies, keep_source=keep_source)


@dataclass(frozen=True)
class FeatureModel:
    """Fitted pruning, scaling and encoding parameters, which stay small at any data volume."""

    pruned: dict[str, Redundancy]
    scales: dict[str, ScalingParams]
    encoding: CategoricalEncoding
    population: bool

    def transform(self, curated: DataFrame, keep_source: bool = False) -> DataFrame:
        """Apply scaling, pruning and encoding in a single projection."""
        scaled = apply_scaling(curated, self.scales, keep_nulls=self.population)
        return self.encoding.transform(scaled.drop(*self.pruned), keep_source)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one line of JSON, so that later batches are encoded consistently."""
        json_df = create_literal_df(
            spark, [(json.dumps(asdict(self)),)], "value string"
        )
        json_df.write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        """Load a model written by `save`."""
        state = json.loads(spark.read.text(path).first().value)
        return cls(
            pruned={
                name: Redundancy(*reason) for name, reason in state["pruned"].items()
            },
            scales={
                name: ScalingParams(*params) for name, params in state["scales"].items()
            },
            encoding=CategoricalEncoding(**state["encoding"]),
            population=state["population"],
        )


def fit_encoding(
    curated: DataFrame,
    max_organisms: int = TOP_ORGANISMS,
    max_indicators: int = MAX_INDICATORS,
) -> CategoricalEncoding:
    """Find the most frequent organisms and fit vocabularies for the three categorical columns."""
    columns = ["standard_type", "bao_format"]
    fit_jobs = {
        # Fetch one extra organism to detect whether an OTHER bucket is needed.
        "organisms": top_categories(curated, "organism", max_organisms + 1).collect,
        "vocabularies": lambda: fit_vocabularies(curated, columns, max_indicators),
    }
    results = run_concurrently(curated.sparkSession, fit_jobs)
    organisms = [row.organism for row in results["organisms"]]
    top_organisms = organisms[:max_organisms]
    groups = sorted({name if name in top_organisms else OTHER for name in organisms})
    return CategoricalEncoding(
        top_organisms, {**results["vocabularies"], "organism_group": groups}
    )


def fit_features(
    curated: DataFrame,
    candidates: Sequence[str] = PRUNING_CANDIDATES,
    population: bool = False,
    max_indicators: int = MAX_INDICATORS,
) -> FeatureModel:
    """Fit a `FeatureModel` on a curated table.

    The table should be materialized, since several aggregations each scan a few of its columns.
    Pruning is skipped if `candidates` is empty. Set `population` to scale by the population
    standard deviation instead of the sample standard deviation.
    """
    fit_jobs = {
        "pruned": lambda: (
            find_redundant_columns(curated, candidates) if candidates else {}
        ),
        "scales": lambda: fit_scaling_params(curated, population=population),
        "encoding": lambda: fit_encoding(curated, max_indicators=max_indicators),
    }
    return FeatureModel(
        **run_concurrently(curated.sparkSession, fit_jobs), population=population
    )


def get_feature_columns(transformed: DataFrame) -> list[str]:
    """Return the descriptor columns remaining after pruning, followed by the indicator columns."""
    descriptors = [name for name in DESCRIPTORS if name in transformed.columns]
    return [*descriptors, *indicator_columns(transformed)]
