"""Bind each model's own columns onto one long series table and scope it.

``bind_series`` reads every input set once, however many models share it: a
single ``explode`` emits one (model, series, period, value) row per model
from each input row, with the model's grain applied as a literal expression.
No join and no shuffle are needed to bind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grains import period_start
from .registry import ModelSpec

BOUND_COLUMNS = ["model_name", "series", "period", "value", "time_grain", "input_date"]


def _check_columns(spec: ModelSpec, df: DataFrame) -> None:
    have = set(df.columns)
    for c in (spec.series_colname, spec.timestamp_colname, spec.target_colname):
        if c not in have:
            raise ValueError(f"model {spec.model_name}: column {c!r} not in input "
                             f"{spec.input_ref} (has {sorted(have)})")


def bind_series(specs: list[ModelSpec], inputs: dict, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long table (model_name, series, period, value, time_grain, input_date) of all specs.

    ``inputs`` maps an input_ref to a DataFrame or a builder of one.  Series
    are cast to text and values to double; NULLs and repeats are kept.  ``keep``
    names input columns that the result has besides.
    """
    by_input: dict[str, list[ModelSpec]] = {}
    for s in specs:
        by_input.setdefault(s.input_ref, []).append(s)
    parts = []
    for ref, group in by_input.items():
        if ref not in inputs:
            raise KeyError(f"unknown input_ref {ref!r}")
        df = inputs[ref]() if callable(inputs[ref]) else inputs[ref]
        for s in group:
            _check_columns(s, df)
        rows = F.array(*[
            F.struct(F.lit(s.model_name).alias("model_name"),
                     F.col(s.series_colname).cast("string").alias("series"),
                     period_start(s.timestamp_colname, s.grain).alias("period"),
                     F.col(s.target_colname).cast("double").alias("value"),
                     F.lit(s.grain).alias("time_grain"),
                     F.to_date(s.timestamp_colname).alias("input_date"))
            for s in group])
        parts.append(df.select(*keep, F.explode(rows).alias("r")).select(*keep, "r.*"))
    if not parts:
        raise LookupError("no models to bind")
    return reduce(DataFrame.unionByName, parts)


def scope_training(bound: DataFrame, min_points: int = 12, keys: tuple[str, ...] = ("model_name", "series")) -> DataFrame:
    """Rows of series with at least ``min_points`` rows; NULL series dropped.

    Rows are counted as they are: NULL values and repeated periods count.
    """
    w = Window.partitionBy(*keys)
    return (bound.where(F.col("series").isNotNull())
            .withColumn("_rows", F.count(F.lit(1)).over(w))
            .where(F.col("_rows") >= min_points).drop("_rows"))
