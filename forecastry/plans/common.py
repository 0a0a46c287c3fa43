"""Helpers shared by the jobs: registry loading and model binding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import inputs as inp
from ..operators import registry as reg
from ..operators import series as ser
from ..sources.store import ForecastStore
from ..sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def stored_tables(store: ForecastStore) -> Tables:
    """The tables below a store, with the models that the store has added to the registry."""
    return Tables(store.spark, store.base, {"forecast_registry": store.read("forecast_registry")})


def registry(t: Tables) -> DataFrame:
    return reg.parse_registry(t["forecast_registry"])


def enabled_specs(t: Tables, name: str | None = None) -> list[reg.ModelSpec]:
    return reg.model_specs(registry(t), name)


def bound_series(t: Tables, specs, gaps_cutoff=inp.GAPS_CUTOFF) -> DataFrame:
    """Long (model_name, series, period, value, time_grain) rows of ``specs``."""
    return ser.bind_series(specs, {s.input_ref: inp.find_input(t, s.input_ref, gaps_cutoff) for s in specs})


def enabled_models_frame(spark: SparkSession, specs) -> DataFrame:
    return spark.createDataFrame([(s.model_name,) for s in specs], "model_name string")
