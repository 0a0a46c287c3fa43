"""Declarative data-quality rules as DataFrame operators.

Each rule returns the offending rows (or values), so a failure can be
inspected, not only counted.  ``check`` runs a whole rule set on one table
with a single aggregation of conditional counts plus one grouped count per
uniqueness rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .inputs import UTILIZATION_SUMS
from .reports import LATEST_COLUMNS


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (NaN is not NULL)."""
    return df.where(F.col(column).isNull())


def missing_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df`` once for each of ``columns`` that is NULL there, named in ``column_name``."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select("*", F.explode(missing).alias("column_name"))


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in two or more rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL value lies outside ``values`` (exact, case-sensitive)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def expression_is_true(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where ``predicate`` is false; unknown (NULL) does not fail."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


@dataclass(frozen=True)
class Rule:
    kind: str           # not_null, unique, accepted_values, expression
    column: str         # column name, or a label for expressions
    values: tuple = ()  # accepted values
    predicate: str = ""  # SQL predicate that must hold
    where: str = ""      # rows the rule applies to; all rows when empty

    def failing(self) -> F.Column:
        c = F.col(self.column) if self.kind != "expression" else None
        if self.kind == "not_null":
            return c.isNull() & (F.coalesce(F.expr(self.where), F.lit(False))
                                 if self.where else F.lit(True))
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == "expression":
            return ~F.coalesce(F.expr(self.predicate), F.lit(True))
        raise ValueError(self.kind)


def check(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """Failure count per rule: (table_name, rule, column_name, failures)."""
    row_rules = [r for r in rules if r.kind != "unique"]
    parts = []
    if row_rules:
        counts = df.agg(*[F.count_if(r.failing()).alias(f"r{i}") for i, r in enumerate(row_rules)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(r.kind).alias("rule"), F.lit(r.column).alias("column_name"),
                     F.col(f"r{i}").cast("long").alias("failures"))
            for i, r in enumerate(row_rules)]))
        parts.append(counts.select(stack.alias("x")).select("x.*"))
    for r in rules:
        if r.kind == "unique":
            parts.append(unique(df, r.column).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit("unique").alias("rule"), F.lit(r.column).alias("column_name"), "failures"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(F.lit(table_name).alias("table_name"), "rule", "column_name", "failures")


def declared_rules() -> dict[str, list[Rule]]:
    """The rules the stored forecast tables must satisfy."""
    out_cols = [c for c in schemas.FORECAST_OUTPUT.fieldNames() if c not in ("yhat_lower", "yhat_upper")]
    run_required = ["forecast_run_id", "run_timestamp", "forecast_name", "status", "start_timestamp"]
    return {
        "forecast_output": [Rule("not_null", c) for c in out_cols] + [Rule("unique", "forecast_id")],
        "forecast_run": [Rule("not_null", c) for c in run_required] + [
            Rule("unique", "forecast_run_id"),
            Rule("accepted_values", "status", schemas.RUN_STATUSES),
            Rule("expression", "rows_inserted", predicate="rows_inserted >= 0"),
            Rule("not_null", "rows_inserted", where="status = 'completed'"),
            Rule("not_null", "data_as_of_month", where="status = 'completed'"),
        ],
        "forecast_training": [Rule("not_null", c) for c in schemas.FORECAST_TRAINING.fieldNames()] + [
            Rule("accepted_values", "model_status", ("ACTIVE",)),
            Rule("accepted_values", "model_type", (schemas.MODEL_TYPE,)),
        ],
    }


def report_rules() -> dict[str, list[Rule]]:
    """The rules that the training inputs and reports must satisfy."""
    latest = [c for c in LATEST_COLUMNS if c not in ("yhat_lower", "yhat_upper")]
    required = {
        "actual_plus_forecast": ["model_name", "period", "series", "value", "is_forecast"],
        "forecast_latest": latest,
        "run_summary": ["forecast_run_id", "model_name", "run_timestamp", "data_as_of_month", "forecasting_periods", "status"],
        "run_health": ["run_date", "model_name", "total_runs", "successful_runs", "failed_runs"],
        "input_distinct_members": ["vb_report_month", "health_plan", "member_count"],
        "input_gaps_by_center": ["fqhc", "gap_month", "member_count"],
        "input_utilization": ["visit_month", "fqhc", *UTILIZATION_SUMS],
    }
    rules = {report: [Rule("not_null", c) for c in columns] for report, columns in required.items()}
    rules["actual_plus_forecast"].append(Rule("accepted_values", "is_forecast", (True, False)))
    rules["forecast_latest"].append(Rule("unique", "forecast_id"))
    rules["run_summary"] += [Rule("unique", "forecast_run_id"), Rule("accepted_values", "status", ("completed", "failed"))]
    return rules


def run_suite(tables: dict[str, DataFrame], rules: dict[str, list[Rule]] | None = None) -> DataFrame:
    """Failure count of every rule, by default of the declared ones."""
    rules = rules or declared_rules()
    return reduce(DataFrame.unionByName, [check(tables[n], n, rules[n]) for n in rules])
