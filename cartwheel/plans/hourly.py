"""The hourly chain: load landed batch files, upsert the main table, rebuild the reporting tables.

Each step publishes its tables and its run-log row in one manifest of the
table store, so a failure leaves every table (and the log) as it was, and a
step runs only when the one before it succeeded. Row counts are collected
with ``observe`` while the tables are written instead of extra scans.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.clean import clean_carts
from cartwheel.operators.merge import guarded_upsert, latest_per_cart, upsert
from cartwheel.operators.summaries import abandonment_analysis, category_performance, daily_summary
from cartwheel.plans.runlog import REFRESH_COMPLETED, UPSERT_COMPLETED, log_entry, next_run_id
from cartwheel.schemas import CLEANED, RUN_LOG, TABLES
from cartwheel.sources.landing import read_cart_files, stage_events
from cartwheel.sources.store import TableStore

LOG = "pipeline_run_log"
MOST_LOG_FOLDERS = 100
MAIN = "main_cart_events"
STAGING = "cart_events"
REPORT_TABLES = ("CartData_Cleaned", "Daily_Summary", "Category_Performance", "Abandonment_Analysis")


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _log_entry_with_rows(store: TableStore, snap: dict, run_id: int, status, counts, now):
    """The run log with one more row. Once it has many folders, all its rows are written to a new one."""
    entry = log_entry(store.spark, run_id, status, counts, not_before=now)
    old = snap["tables"].get(LOG, {"paths": [], "defaults": {}})
    if len(old["paths"]) >= MOST_LOG_FOLDERS:
        return {"paths": [store.write_folder(LOG, _log(store, snap).unionByName(entry).coalesce(1))], "defaults": {}}
    path = store.write_folder(LOG, entry)
    return {"paths": list(old["paths"]) + [path], "defaults": dict(old.get("defaults", {}))}


def _log(store: TableStore, snap: dict):
    if LOG in snap["tables"]:
        return store.read(LOG, snap)
    return store.spark.createDataFrame([], RUN_LOG)


def load_staging(spark: SparkSession, landing: str, store: TableStore, now: dt.datetime) -> int:
    """Replace the staging table with every matching batch file under ``landing``; returns the row count."""
    staged, obs = _counted(stage_events(read_cart_files(spark, landing), now), "staging")
    store.replace({STAGING: staged})
    return int(obs.get["rows"])


def upsert_step(store: TableStore, now: dt.datetime, guarded: bool = False, marks: dict | None = None,
                staging: DataFrame | None = None) -> dict:
    """Merge the latest staged version of each cart into main and log the counts.

    Publishes the new main version and the UPSERT_COMPLETED log row together.
    """
    if staging is not None and staging.sparkSession is not store.spark:
        # A streaming micro-batch lives in its own session; read and write through that session so
        # the row counts observed on the staged rows are reported by the same write.
        store = TableStore(staging.sparkSession, store.root)
    snap = store.snapshot()
    staging = staging if staging is not None else store.read(STAGING, snap)
    staging, staged_obs = _counted(staging, "staged")
    main = store.read(MAIN, snap)
    winners = latest_per_cart(staging)
    merge = guarded_upsert if guarded else upsert
    merged = merge(main, winners, now, keep_flags=True)
    obs = Observation("upsert")
    observed = merged.observe(
        obs, F.count(F.lit(1)).alias("after"), F.count(F.when(F.col("__t"), 1)).alias("before"),
        F.count(F.when(F.col("__s"), 1)).alias("touched"))
    made = []
    try:
        main_path = store.write_folder(MAIN, observed.drop("__t", "__s"))
        made.append(main_path)
        m = obs.get
        counts = {"staging_rows": int(staged_obs.get["rows"]), "main_rows_before": m["before"],
                  "main_rows_after": m["after"], "inserted_or_updated_rows": m["touched"]}
        run_id = next_run_id(_log(store, snap))
        log = _log_entry_with_rows(store, snap, run_id, UPSERT_COMPLETED, counts, now)
        made.append(log["paths"][-1])
        store.publish({MAIN: store.entry_for(MAIN, main_path), LOG: log}, marks, snap)
    except Exception:
        for path in made:
            store.fs.delete_own(path)
        raise
    return dict(counts, run_id=run_id)


def refresh_step(store: TableStore, now: dt.datetime, marks: dict | None = None) -> dict:
    """Rebuild the cleaned table and the three summaries from main; publish all four with the log row."""
    spark = store.spark
    snap = store.snapshot()
    main = store.read(MAIN, snap)
    made: list[str] = []
    try:
        cleaned, c_obs = _counted(clean_carts(main, now), "cleaned")
        cleaned_path = store.write_folder("CartData_Cleaned", cleaned)
        made.append(cleaned_path)
        stored_cleaned = spark.read.schema(CLEANED).parquet(cleaned_path)
        paths = {"CartData_Cleaned": cleaned_path}
        counts = {"cleaned_rows": int(c_obs.get["rows"])}

        def write_summary(item):
            table, build, key = item
            frame, obs = _counted(build(stored_cleaned, now), table)
            path = store.write_folder(table, frame)
            made.append(path)
            return table, key, path, int(obs.get["rows"])

        # The three summaries read the same stored cleaned table; their jobs run side by side.
        summaries = (("Daily_Summary", daily_summary, "daily_summary_rows"),
                     ("Category_Performance", category_performance, "category_rows"),
                     ("Abandonment_Analysis", abandonment_analysis, "abandonment_rows"))
        with ThreadPoolExecutor(max_workers=len(summaries)) as pool:
            futures = [pool.submit(write_summary, item) for item in summaries]
            for future in futures:
                table, key, path, rows = future.result()
                paths[table] = path
                counts[key] = rows
        run_id = next_run_id(_log(store, snap))
        log = _log_entry_with_rows(store, snap, run_id, REFRESH_COMPLETED, counts, now)
        made.append(log["paths"][-1])
        entries = {t: {"paths": [p], "defaults": {}} for t, p in paths.items()}
        entries[LOG] = log
        store.publish(entries, marks, snap)
    except Exception:
        for path in made:
            store.fs.delete_own(path)
        raise
    return dict(counts, run_id=run_id)


def run_hourly(spark: SparkSession, landing: str, store: TableStore, now: dt.datetime) -> DataFrame:
    """Load, upsert and refresh with one ``now``; returns the two run-log rows it appended."""
    load_staging(spark, landing, store, now)
    up = upsert_step(store, now)
    ref = refresh_step(store, now)
    log = store.read(LOG)
    return log.filter(F.col("run_id").isin(up["run_id"], ref["run_id"])).orderBy("run_id")


def layer_row_counts(store: TableStore) -> DataFrame:
    """Row counts of the staging, main and four reporting tables, in one job."""
    snap = store.snapshot()
    frames = [store.read(t, snap).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("layer"), "row_count")
              for t in (STAGING, MAIN) + REPORT_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ensure_tables(store: TableStore, now: dt.datetime) -> None:
    """Create absent tables with their declared schemas; add missing tracking columns to main.

    Existing tables keep their files and rows; columns added to main are
    recorded as defaults filled with ``now``, so no data is rewritten.
    """
    spark = store.spark
    snap = store.snapshot()
    missing = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()
               if name not in snap["tables"]}
    if missing:
        store.replace(missing)
    snap = store.snapshot()
    if MAIN not in missing:
        on_disk = set(spark.read.parquet(snap["tables"][MAIN]["paths"][0]).columns)
        defaults = snap["tables"][MAIN].get("defaults", {})
        add = {c: now.strftime("%Y-%m-%d %H:%M:%S.%f") for c in ("first_loaded_at", "last_updated_at")
               if c not in on_disk and c not in defaults}
        if add:
            store.add_defaults(MAIN, add)


def add_tracking_columns(main: DataFrame, now: dt.datetime) -> DataFrame:
    """Add ``first_loaded_at`` and ``last_updated_at`` filled with ``now`` where a frame lacks them."""
    from cartwheel.session import ntz
    missing = {c: ntz(now) for c in ("first_loaded_at", "last_updated_at") if c not in main.columns}
    return main.withColumns(missing) if missing else main
