"""The model registry: parse, validate and select model configurations.

The registry is a small configuration table (one row per model), so it is
the one thing the driver collects - behind a size bound - to build one
query branch per model.  Series data never reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grains import GRAINS
from ..functions.sizing import bounded_collect

REGISTRY_COLUMNS = ["model_name", "input_ref", "series_colname", "timestamp_colname",
                    "target_colname", "forecast_periods", "time_grain", "enabled"]
MAX_MODELS = 10_000


@dataclass(frozen=True)
class ModelSpec:
    model_name: str
    input_ref: str
    series_colname: str
    timestamp_colname: str
    target_colname: str
    forecast_periods: int
    time_grain: str
    enabled: bool

    @property
    def grain(self) -> str:
        return self.time_grain.strip().lower()


def enabled_flag(raw) -> "F.Column":
    """True when the text, trimmed and lower-cased, is 'true'."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(F.lower(F.trim(c.cast("string"))) == F.lit("true"), F.lit(False))


def parse_registry(raw: DataFrame) -> DataFrame:
    """Typed registry: spellings kept, ``enabled`` parsed to boolean."""
    return raw.select(
        "model_name", "input_ref", "series_colname", "timestamp_colname", "target_colname",
        F.col("forecast_periods").cast("int").alias("forecast_periods"), "time_grain",
        enabled_flag("enabled").alias("enabled"))


def registry_problems(registry: DataFrame) -> DataFrame:
    """One row per configuration fault: duplicate names, bad horizons or grains."""
    dup = (registry.groupBy(F.lower("model_name").alias("key")).count()
           .where("count > 1")
           .select(F.concat(F.lit("duplicate model_name: "), "key").alias("problem")))
    bad_h = registry.where(F.col("forecast_periods").isNull() | (F.col("forecast_periods") < 1)) \
        .select(F.concat(F.lit("bad forecast_periods: "), "model_name").alias("problem"))
    bad_g = registry.where(~F.coalesce(F.lower("time_grain").isin(*GRAINS), F.lit(False))) \
        .select(F.concat(F.lit("bad time_grain: "), "model_name").alias("problem"))
    return dup.unionByName(bad_h).unionByName(bad_g)


def validate_registry(registry: DataFrame) -> DataFrame:
    """Raise if the registry has faults; return it unchanged otherwise."""
    problems = [r.problem for r in bounded_collect(registry_problems(registry), MAX_MODELS)]
    if problems:
        raise ValueError("invalid forecast registry: " + "; ".join(sorted(problems)))
    return registry


def _check_unique(rows) -> None:
    seen: dict[str, str] = {}
    dups = set()
    for r in rows:
        k = (r.model_name or "").lower()
        if k in seen:
            dups.add(k)
        seen[k] = r.model_name
    if dups:
        raise ValueError(f"duplicate model names in registry: {sorted(dups)}")


def model_specs(registry: DataFrame, name: str | None = None) -> list[ModelSpec]:
    """Enabled models: the one named (ignoring case) or all, ordered by name.

    The registry is collected once (it is configuration, bounded by
    ``MAX_MODELS``); duplicate names ignoring case, or no match, are errors.
    """
    rows = bounded_collect(registry.select(*REGISTRY_COLUMNS), MAX_MODELS, "registry rows")
    _check_unique(rows)
    chosen = [r for r in rows if r.enabled and (name is None or r.model_name.lower() == name.lower())]
    if not chosen:
        raise LookupError(f"no enabled model named {name!r}" if name else "no enabled models")
    chosen.sort(key=lambda r: r.model_name.encode("utf-8"))
    return [ModelSpec(**r.asDict()) for r in chosen]


def select_models(registry: DataFrame, name: str | None = None) -> DataFrame:
    """Enabled registry rows as a DataFrame, same rules as ``model_specs``."""
    specs = model_specs(registry, name)
    spark = registry.sparkSession
    return spark.createDataFrame([tuple(s.__dict__[c] for c in REGISTRY_COLUMNS) for s in specs],
                                 registry.select(*REGISTRY_COLUMNS).schema)
