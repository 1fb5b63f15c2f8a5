"""Shared result type, reporting and scoring helpers for the models."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, localtimestamp, map_from_arrays

from tillhouse.sources import files
from tillhouse.sources.scratch import get_shared_folder

REPORT_DIR_CONFIG_KEY = "spark.tillhouse.reportDir"


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows and its report: evaluation metrics against simple baselines, or a summary of findings."""

    rows: DataFrame
    report: Mapping[str, object]


def get_report_dir(spark: SparkSession) -> str:
    """Return the path of the model reports table. Unlike scratch space, it persists after the application exits."""
    return (
        spark.conf.get(REPORT_DIR_CONFIG_KEY, None)
        or f"{get_shared_folder(spark)}/model_reports"
    )


def write_report(
    spark: SparkSession, model_name: str, report: Mapping[str, object]
) -> None:
    """Write one row per metric (`figure`) with its JSON-encoded `value`.

    Each report gets its own partition directory, so models can run concurrently.
    """
    metrics = map_from_arrays(
        lit(list(report)), lit([json.dumps(value) for value in report.values()])
    )
    report_df = spark.range(1, numPartitions=1).select(
        lit(model_name).alias("model"),
        localtimestamp().alias("reported_at"),
        explode(metrics).alias("figure", "value"),
    )
    report_df.write.parquet(f"{get_report_dir(spark)}/report_id=r{uuid.uuid4().hex}")


def read_reports(spark: SparkSession) -> DataFrame:
    """Read the metrics from all saved reports."""
    return spark.read.parquet(files.literal(get_report_dir(spark)))


def linear_predictor(
    features: Sequence[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return a fitted linear model as a column expression, which scores rows without assembling feature vectors."""
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        lit(float(intercept)),
    )
