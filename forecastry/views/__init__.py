"""The training inputs and reports as catalog views for SQL users.

Each view is a query over the stored files themselves, which Spark lists anew
whenever the view is read: facts loaded and runs logged later show without
publishing again.  The ``.sql`` files name the stored tables plainly; publishing
puts the queries that read them in front, as common table expressions.  A file
that starts with a comma adds expressions of its own.
"""

from __future__ import annotations

import os
import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import inputs
from ..sources.store import TABLE_SCHEMAS, ForecastStore
from ..sources.tables import Tables, table_path

#: In the order in which they build on each other.
VIEWS = ("vw_fact_care_gap_ff_fcast", "vw_fact_care_gaps_fqhc_fcast", "vw_fact_high_utilizer_fcast",
         "vw_forecast_output_latest", "vw_actual_plus_forecast", "vw_forecast_run_summary", "vw_forecast_run_health")
#: Inputs that views serve already.
SERVED = ("members_by_plan", "gaps_by_centre", "utilization_by_centre")


def name(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_files(path: str, table: str) -> str:
    """A query of the declared columns of a table's files."""
    columns = ", ".join(f"CAST({name(f.name)} AS {f.dataType.simpleString()}) AS {name(f.name)}" for f in schemas.TABLES[table])
    return f"SELECT {columns} FROM parquet.{name(path)}"


def stored_table(tables_dir: str, store: ForecastStore | None, table: str) -> str:
    """A query of all rows of a table, those that a store has added included."""
    if store is None or table not in TABLE_SCHEMAS:
        return read_files(table_path(tables_dir, table), table)
    store.append(table, store.spark.createDataFrame([], TABLE_SCHEMAS[table]))  # so that there are files to read
    own, done = read_files(store.path(table), table), store.latest_compaction(table)
    if done is None:
        return f"{read_files(table_path(store.base, table), table)} UNION ALL {own}" if store.base else own
    old = read_files(os.path.join(store.root, "compacted", table, done.folder), table)
    return f"{old} UNION ALL {own} WHERE appended_on >= DATE '{done.before}'"


def other_inputs(t: Tables, tables_dir: str) -> str:
    """Queries of the other relations that registry rows name, in the columns that they use."""
    used: dict[str, list] = {}
    for row in t["forecast_registry"].where(~t["forecast_registry"]["input_ref"].isin(*SERVED)).toLocalIterator():
        used.setdefault(row.input_ref, []).append(row)
    parts = []
    for ref, rows in used.items():
        maps = []
        for column, kind in (("timestamp_colname", "DATE"), ("series_colname", "STRING"), ("target_colname", "DOUBLE")):
            names = sorted({row[column] for row in rows})
            maps.append("map(" + ", ".join(f"{text(c)}, CAST({name(c)} AS {kind})" for c in names) + ")")
        source = name(ref) if t.in_catalog(ref) else f"parquet.{name(table_path(tables_dir, ref))}"
        parts.append(f"UNION ALL SELECT {text(ref)}, {', '.join(maps)} FROM {source}")
    return "\n  ".join(parts)


def publish_views(spark: SparkSession, tables_dir: str, store: ForecastStore | None = None,
                  gaps_cutoff: str = inputs.GAPS_CUTOFF) -> None:
    """Create or replace all views in the current database.

    ``store`` adds the runs of a forecast store to the history of the tables folder.  Publish again after
    compacting the store, or when the registry names a relation for the first time.
    """
    filled = {"{gaps_cutoff}": str(gaps_cutoff), "{other_inputs}": other_inputs(Tables(spark, tables_dir), tables_dir)}
    stored: dict[str, str] = {}
    for view in VIEWS:
        body = resources.files(__package__).joinpath(f"{view}.sql").read_text()
        for slot, value in filled.items():
            body = body.replace(slot, value)
        needed = [t for t in schemas.TABLES if re.search(rf"(FROM|JOIN) {t}\b", body)]
        for table in needed:
            stored.setdefault(table, stored_table(tables_dir, store, table))
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS WITH " + ", ".join(f"{t} AS ({stored[t]})" for t in needed) + body)


def publish_report_views(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the views; return the number of rows that each shows now."""
    publish_views(spark, tables_dir, ForecastStore(spark, store_root, base=tables_dir) if store_root else None)
    return spark.sql(" UNION ALL ".join(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in VIEWS))
