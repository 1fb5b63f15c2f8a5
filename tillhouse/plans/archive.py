"""Fact archive partitioned by order month, for querying by period rather than by load batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse import schemas
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import truncate_to_day
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.versions import VersionStore

MONTH_COLUMN = "order_month"
UNDATED_PARTITION = "undated"
_SCHEMA = StructType([*schemas.FACT_ORDERS, StructField(MONTH_COLUMN, StringType())])


class ArchiveMismatchError(RuntimeError):
    """Raised when the written data's control totals do not match the input. The archive is left unchanged."""


class MonthlyArchive:
    """Archive stored as `version=N/order_month=yyyy-MM`. Each month is read from the latest version containing it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def write(self, facts: DataFrame) -> None:
        """Overwrite only the month partitions present in `facts`, after validating their counts and sums."""
        month = coalesce(
            substring_index(truncate_to_day("order_date").cast("string"), "-", 2),
            lit(UNDATED_PARTITION),
        )
        df = facts.withColumn(MONTH_COLUMN, month)
        version, manifest = self._versions.latest()
        staging_path = self._versions.draft()
        # Rebalance so that a small month produces one file and a large month is split across tasks.
        df.hint("rebalance", MONTH_COLUMN).write.partitionBy(MONTH_COLUMN).parquet(
            staging_path
        )

        staged_df = self.spark.read.schema(_SCHEMA).parquet(files.literal(staging_path))
        expected, actual = run_in_parallel(
            self.spark, lambda: _control_totals(df), lambda: _control_totals(staged_df)
        )
        if actual != expected:
            raise ArchiveMismatchError(f"expected {expected}, found {actual}")
        self._versions.publish(
            staging_path,
            version + 1,
            {**manifest, **dict.fromkeys(expected, version + 1)},
        )

    def folders(self) -> dict[str, str]:
        """Return the partition path for each archived month."""
        _, manifest = self._versions.latest()
        return {
            month: f"{self._versions.folder(version)}/{MONTH_COLUMN}={month}"
            for month, version in manifest.items()
        }

    def read(self) -> DataFrame:
        """Read all archived order lines, including `order_month`. Filtering on that column prunes partitions."""
        paths = [files.literal(path) for path in self.folders().values()]
        if not paths:
            return self.spark.createDataFrame([], _SCHEMA)
        reader = self.spark.read.schema(_SCHEMA).option("basePath", self._versions.path)
        return reader.parquet(*paths).select(*_SCHEMA.names)

    def summary(self) -> DataFrame:
        """Return counts, totals and the load time range for each month."""
        return (
            self.read()
            .groupBy(MONTH_COLUMN)
            .agg(
                count("*").alias("line_count"),
                count_distinct("order_id").alias("total_orders"),
                F.sum("qty").alias("units"),
                money_sum().alias("total_revenue"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )


def _control_totals(df: DataFrame) -> dict[str, list]:
    monthly_df = df.groupBy(MONTH_COLUMN).agg(count("*"), F.sum("qty"), money_sum())
    return {month: totals for month, *totals in monthly_df.collect()}
