"""Data quality checks. Each can count its violations and return the failing rows."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class Check(ABC):
    """A named data quality check on one column of a table."""

    name: str
    table_name: str
    column: str

    @abstractmethod
    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check, with all their columns."""

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation."""
        return self.offenders(df)


class NotNull(Check):
    """Check that the column contains no nulls."""

    def offenders(self, df: DataFrame) -> DataFrame:
        return df.where(col(self.column).isNull())


class NotNegative(Check):
    """Check that the column contains no negative values. Zero and null pass."""

    def offenders(self, df: DataFrame) -> DataFrame:
        return df.where(col(self.column) < 0)


@dataclass(frozen=True)
class Unique(Check):
    """Check uniqueness in rows matching the SQL filter `among`. Each duplicated value, including null, is one violation."""

    among: str = "true"

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self.among)
            .groupBy(self.column)
            .count()
            .where(col("count") > 1)
            .select(self.column)
        )

    def offenders(self, df: DataFrame) -> DataFrame:
        return lookup_join(
            df.where(self.among),
            self.violations(df),
            [self.column],
            "left_semi",
            null_safe=True,
        )


def evaluate(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with `check_name`, `violations` and `passed`."""
    violation_counts = (
        check.violations(tables[check.table_name]).agg(
            lit(check.name).alias("check_name"), count("*").alias("violations")
        )
        for check in checks
    )
    return reduce(DataFrame.unionByName, violation_counts).withColumn(
        "passed", col("violations") == 0
    )
