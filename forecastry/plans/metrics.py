"""Add a metric to the registry, then train, forecast and report it.

A metric is one registry row.  It may name any input set, any table of the
tables folder or any catalog table or view, with columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..context import RunContext
from ..operators import registry as reg
from ..operators import reports
from ..session import fresh_work_dir
from ..sources.store import ForecastStore
from .common import bound_series, enabled_models_frame, enabled_specs, registry, stored_tables
from .forecasting import run_forecast
from .training import train


def register_model(store: ForecastStore, spec: reg.ModelSpec) -> None:
    """Append one row to the store's registry; a name in use, a bad horizon or an unknown grain fails with nothing written."""
    row = store.spark.createDataFrame([tuple(str(getattr(spec, f.name)) if f.name == "enabled" else getattr(spec, f.name)
                                             for f in schemas.REGISTRY_RAW)], schemas.REGISTRY_RAW)
    reg.validate_registry(registry(stored_tables(store)).unionByName(reg.parse_registry(row)))
    store.append("forecast_registry", row)


def model_report(store: ForecastStore, model_name: str) -> DataFrame:
    """All actuals of one model, then its latest forecasts after the last of them."""
    t = stored_tables(store)
    specs = enabled_specs(t, model_name)
    output = store.read("forecast_output").where(F.lower("model_name") == model_name.lower())
    latest = reports.latest_forecast(output, store.read("forecast_run"))
    return reports.actual_plus_forecast(bound_series(t, specs), latest, enabled_models_frame(store.spark, specs))


def add_metric(spark: SparkSession, tables_dir: str, spec: reg.ModelSpec, store_root: str | None = None,
               ctx: RunContext | None = None) -> DataFrame:
    """Register ``spec``, train and forecast it, and return its report; other models are untouched."""
    store, ctx = ForecastStore(spark, store_root or fresh_work_dir(spark, "store"), base=tables_dir), ctx or RunContext()
    register_model(store, spec)
    t = stored_tables(store)
    train(store, t, [spec], ctx)
    run_forecast(store, t, spec, ctx)
    return model_report(store, spec.model_name)
