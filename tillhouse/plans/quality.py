"""Data quality checks for the silver tables: completeness, uniqueness and validity."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tillhouse.operators.checks import Check, NotNegative, NotNull, Unique, evaluate
from tillhouse.plans.warehouse import Warehouse

DIMENSION_CHECKS = (
    NotNull("no_null_customer_ids", "dim_customers", "customer_id"),
    Unique(
        "no_duplicate_active_records",
        "dim_customers",
        "customer_id",
        among="is_current",
    ),
)
FACT_CHECKS = (NotNegative("no_negative_revenue", "fact_orders", "total_item_cost"),)
CHECKS = (*DIMENSION_CHECKS, *FACT_CHECKS)


class QualityGateError(RuntimeError):
    """Raised when a quality check fails. `report` has one row per check, including those that passed."""

    def __init__(self, report: Sequence[Row]):
        self.report = report
        failed_checks = ", ".join(
            f"{row.check_name} ({row.violations})" for row in report if not row.passed
        )
        super().__init__(f"quality checks failed: {failed_checks}")


def report(warehouse: Warehouse, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check with `check_name`, `violations` and `passed`."""
    table_names = {check.table_name for check in checks}
    return evaluate(
        checks, {name: warehouse.tables[name].read() for name in table_names}
    )


def enforce(warehouse: Warehouse, checks: Sequence[Check] = CHECKS) -> list[Row]:
    """Evaluate all checks and return the report, or raise `QualityGateError` if any fail. No table is modified."""
    results = report(warehouse, checks).collect()
    if not all(row.passed for row in results):
        raise QualityGateError(results)
    return results


def quarantine_invalid_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Copy a silver table's invalid rows to its quarantine table, with all columns and once per failed `check_name`."""
    df = warehouse.tables[table_name].read()
    invalid_dfs = (
        check.offenders(df).select(lit(check.name).alias("check_name"), "*")
        for check in CHECKS
        if check.table_name == table_name
    )
    return warehouse.quarantine(table_name, reduce(DataFrame.unionByName, invalid_dfs))
