"""Table-level entry points: each takes a Spark session and the folder holding the shop's tables.

These read the Parquet tables (``raw_carts``, ``catalog_products``,
``shop_users``, ``cart_sessions``, ``landed_cart_events``,
``main_cart_events``, ``recovery_actions``, ``etl_run_log``), run one job and return its result
as a DataFrame. Jobs that write tables or files do so in a new folder under
the session's ``spark.checkpoint.dir``. ``now`` is the run time; the
default is the as-of time of the March 2025 data set.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import approx, baskets, checks, enrich, merge, profile, reach, reports, summaries, timelines
from cartwheel.operators.clean import clean_carts
from cartwheel.operators.matching import carts_to_match, group_balance, matched_carts, recovery_rates
from cartwheel.operators.propensity import abandonment_propensity
from cartwheel.operators.shifts import MIN_GAIN, abandonment_rate_shifts
from cartwheel.plans import hourly
from cartwheel.plans.incremental import both_summaries, incremental_daily_refresh, incremental_summary_refresh
from cartwheel.schemas import EVENT_COLUMNS
from cartwheel.session import work_folder
from cartwheel.sources.landing import (landed_batch_rows, read_cart_files, staged_from_landed, typed_events,
                                       write_cart_batch)
from cartwheel.sources.store import TableStore
from cartwheel.sources.tables import read_table, written

AS_OF = dt.datetime(2025, 4, 1)
log = logging.getLogger(__name__)


def _main(spark, folder):
    return read_table(spark, folder, "main_cart_events")


def _cleaned(spark, folder, now):
    return clean_carts(_main(spark, folder), now)


def _landed(spark, folder):
    return read_table(spark, folder, "landed_cart_events")


def _staged(spark, folder, now):
    return staged_from_landed(_landed(spark, folder), now)


def _store_with_main(spark, folder, label):
    store = TableStore(spark, work_folder(spark, label))
    store.adopt({"main_cart_events": f"{folder.rstrip('/')}/main_cart_events.parquet",
                 "pipeline_run_log": f"{folder.rstrip('/')}/etl_run_log.parquet"})
    return store


# -- enrichment ---------------------------------------------------------------

def _enrich_inputs(spark, folder):
    return (read_table(spark, folder, "raw_carts"), read_table(spark, folder, "catalog_products"),
            read_table(spark, folder, "shop_users"), read_table(spark, folder, "cart_sessions"))


def cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.cart_lines(read_table(spark, folder, "raw_carts"))


def cart_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.cart_line_totals(read_table(spark, folder, "raw_carts"))


def priced_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.priced_cart_lines(read_table(spark, folder, "raw_carts"), read_table(spark, folder, "catalog_products"))


def cart_value_rollup(spark: SparkSession, folder: str) -> DataFrame:
    r = enrich.cart_rollup(read_table(spark, folder, "raw_carts"), read_table(spark, folder, "catalog_products"))
    return r.select("cart_id", "cart_total", "product_count", "cart_value", "avg_product_price", "cart_size_category")


def cart_primary_category(spark: SparkSession, folder: str) -> DataFrame:
    r = enrich.cart_rollup(read_table(spark, folder, "raw_carts"), read_table(spark, folder, "catalog_products"))
    return r.select("cart_id", "primary_category")


def abandonment_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    carts, products, _, sessions = _enrich_inputs(spark, folder)
    return enrich.risk_scores(carts, products, sessions)


def carts_with_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    carts = read_table(spark, folder, "raw_carts").select("id", "userId")
    out = enrich.user_profiles(carts, read_table(spark, folder, "shop_users"))
    return out.select(F.col("id").alias("cart_id"), F.col("userId").alias("user_id"),
                      "user_name", "user_age", "user_gender")


def enriched_events(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    carts, products, users, sessions = _enrich_inputs(spark, folder)
    return enrich.enrich_carts(carts, products, users, sessions, now)


def enrich_hourly_carts(spark: SparkSession, folder: str, now: dt.datetime = AS_OF,
                        landing: str | None = None) -> DataFrame:
    """Enrich the current carts, land them as this hour's batch and return the landed events."""
    landing = landing or work_folder(spark, "landing")
    batch = write_cart_batch(enriched_events(spark, folder, now), landing, now)
    landed = read_cart_files(spark, batch)
    summary = profile.batch_summary(landed).first()
    log.info("batch %s: %s", batch, summary.asDict())
    return landed


def bootstrap_initial_carts(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Enrich the initial carts (no sessions yet), save them as JSON, check the file and log quick insights from it."""
    carts, products, users, _ = _enrich_inputs(spark, folder)
    events = written(enrich.enrich_carts(carts, products, users, None, now), "initial-carts")
    batch = write_cart_batch(events, work_folder(spark, "bootstrap"), now)
    back = read_cart_files(spark, batch)
    check = profile.roundtrip_check(typed_events(events), back).first()
    if not check["equal"]:
        raise RuntimeError(f"bootstrap file does not read back equal: {check.asDict()}")
    for title, frame in (("summary", profile.batch_summary(back)),
                         ("abandonment by device", profile.abandonment_by_device(back)),
                         ("revenue by cart size", profile.revenue_by_cart_size(back)),
                         ("top reasons", profile.top_abandonment_reasons(back))):
        log.info("%s: %s", title, [r.asDict() for r in frame.collect()])
    return back


def product_lost_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Which products shoppers leave behind, over the current carts."""
    carts, products, _, sessions = _enrich_inputs(spark, folder)
    return enrich.product_losses(carts, products, sessions)


def products_left_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that shoppers leave behind together, as a basis for bundle offers."""
    carts, products, _, sessions = _enrich_inputs(spark, folder)
    return baskets.products_left_together(carts, products, sessions)


# -- staging, merge and audit ---------------------------------------------------

def latest_cart_versions(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    return merge.latest_per_cart(_staged(spark, folder, now)).select(*EVENT_COLUMNS)


def staging_rejects(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Rows an upsert would not apply, written to a quarantine table beside staging."""
    rejects = merge.staging_rejects(_staged_with_files(spark, folder))
    store = TableStore(spark, work_folder(spark, "staging"))
    store.replace({"cart_events_rejects": rejects})
    return store.read("cart_events_rejects")


def upsert_main_carts(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    store = _store_with_main(spark, folder, "upsert")
    hourly.upsert_step(store, now, staging=_staged(spark, folder, now))
    return store.read("main_cart_events")


def guarded_upsert_main_carts(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    store = _store_with_main(spark, folder, "guarded-upsert")
    hourly.upsert_step(store, now, guarded=True, staging=_staged(spark, folder, now))
    return store.read("main_cart_events")


def upsert_counts(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    staged = _staged(spark, folder, now)
    merged = merge.upsert(_main(spark, folder), merge.latest_per_cart(staged), now, keep_flags=True)
    return merge.upsert_counts(staged, merged)


def upsert_change_audit(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    return merge.change_audit(_main(spark, folder), merge.latest_per_cart(_staged(spark, folder, now)))


def cart_id_collisions(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    return merge.cart_id_collisions(_staged(spark, folder, now), _main(spark, folder))


def _staged_with_files(spark, folder):
    return typed_events(landed_batch_rows(_landed(spark, folder)), keep=("source_file",))


def cart_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version of every cart, with the time at which the next one replaced it."""
    return timelines.cart_version_history(_staged_with_files(spark, folder))


def cart_recovery_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Lost revenue of followed-up carts before and after each kind of recovery action."""
    return timelines.recovery_uplift(read_table(spark, folder, "recovery_actions"), _staged_with_files(spark, folder), _main(spark, folder))


def matched_recovery_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Every followed-up cart beside a similar one that nobody followed up; logs how alike both groups are and what each recovered."""
    carts = carts_to_match(read_table(spark, folder, "recovery_actions"), _staged_with_files(spark, folder), _main(spark, folder))
    found = written(matched_carts(carts), "matched-carts")
    for title, frame in (("differences in standard deviations", group_balance(carts, found)), ("recovery rates", recovery_rates(found))):
        log.info("%s: %s", title, [r.asDict() for r in frame.collect()])
    return found.select("action", "cart_id", "left_at", "recovered", F.col("match.cart_id").alias("match_cart_id"),
                        F.col("match.left_at").alias("match_left_at"), F.col("match.recovered").alias("match_recovered"))


def enrich_and_merge_current_carts(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Enrich the current carts and merge them straight into main, without landing a file."""
    store = _store_with_main(spark, folder, "enrich-merge")
    events = enriched_events(spark, folder, now).withColumn("staging_load_date", F.lit(None).cast("timestamp_ntz"))
    hourly.upsert_step(store, now, staging=events)
    return store.read("main_cart_events")


def refresh_reporting_tables(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    store = _store_with_main(spark, folder, "refresh")
    hourly.refresh_step(store, now)
    entry = store.read("pipeline_run_log").orderBy(F.col("run_id").desc()).limit(1)
    return entry.select("cleaned_rows", "daily_summary_rows", "category_rows", "abandonment_rows",
                        "status", "message")


def daily_summary_after_upsert(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    store = _store_with_main(spark, folder, "incremental")
    out = incremental_daily_refresh(store, _staged(spark, folder, now), now)
    return out.drop("LoadDate")


def summaries_after_upsert(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The stored category and reason summaries after the landed batches are merged, brought up to date from the changed carts alone."""
    store = _store_with_main(spark, folder, "running-summaries")
    incremental_summary_refresh(store, _staged(spark, folder, now), now)
    return both_summaries(store)


def daily_lost_revenue(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Lost revenue per day: landed batches -> latest versions -> upsert into an empty main -> clean -> daily."""
    from cartwheel.schemas import MAIN
    winners = merge.latest_per_cart(_staged(spark, folder, now))
    empty_main = spark.createDataFrame([], MAIN)
    main = merge.upsert(empty_main, winners, now)
    daily = summaries.daily_summary(clean_carts(main, now), now)
    return daily.select("summary_date", "total_carts", "total_abandoned_carts", "abandonment_rate", "lost_revenue")


# -- cleaning, summaries and reports ---------------------------------------------

def clean_cart_table(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The cleaned table, written as CartData_Cleaned and returned from the stored copy."""
    store = TableStore(spark, work_folder(spark, "cleaned"))
    store.replace({"CartData_Cleaned": _cleaned(spark, folder, now)})
    return store.read("CartData_Cleaned")


def classify_abandonment_reasons(spark: SparkSession, folder: str) -> DataFrame:
    from cartwheel.functions.rules import abandonment_category
    return (_main(spark, folder).groupBy("abandoned", "abandonment_reason")
            .agg(F.count(F.lit(1)).alias("carts"))
            .select("abandoned", "abandonment_reason",
                    abandonment_category(F.col("abandoned"), F.col("abandonment_reason")).alias("abandonment_category"),
                    "carts"))


def map_category_groups(spark: SparkSession, folder: str) -> DataFrame:
    from cartwheel.functions.rules import category_group, cleaned_category
    return (_main(spark, folder).groupBy("primary_category").agg(F.count(F.lit(1)).alias("carts"))
            .select("primary_category", cleaned_category(F.col("primary_category")).alias("cleaned_category"),
                    category_group(F.col("primary_category")).alias("category_group"), "carts"))


def _summary_table(name, build):
    def job(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
        store = _store_with_main(spark, folder, name)
        store.replace({name: build(_cleaned(spark, folder, now), now)})
        return store.read(name)
    job.__name__ = name.lower()
    job.__doc__ = f"Rebuild the stored {name} table from the cleaned carts and return it."
    return job


daily_summary = _summary_table("Daily_Summary", summaries.daily_summary)
category_performance = _summary_table("Category_Performance", summaries.category_performance)
abandonment_analysis = _summary_table("Abandonment_Analysis", summaries.abandonment_analysis)


def _report(build, doc):
    def job(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
        return build(_cleaned(spark, folder, now))
    job.__name__ = build.__name__
    job.__doc__ = doc
    return job


executive_summary = _report(reports.executive_summary, "One-row executive view over valid carts.")
daily_trend = _report(reports.daily_trend, "Daily trend report in date order.")
reason_breakdown = _report(reports.reason_breakdown, "Abandoned carts by reason category, largest loss first.")
device_performance = _report(reports.device_performance, "Conversion and revenue per device type.")
category_report = _report(reports.category_report, "Revenue and conversion per category, Other group excluded.")
hourly_performance = _report(reports.hourly_performance, "Carts and revenue by hour of day.")
demographics = _report(reports.demographics, "Conversion and revenue by age group and gender.")
cart_size_report = _report(reports.cart_size_report, "Carts and revenue per cart size band, in band order.")
recovery_opportunities = _report(reports.recovery_opportunities, "Abandoned-cart groups ranked by recovery priority.")
session_impact = _report(reports.session_impact, "Conversion and value by session-length band.")
weekday_hour_conversion = _report(reports.weekday_hour_conversion, "Conversion heat map by weekday and hour.")
customer_abandonment_profile = _report(reports.customer_abandonment_profile, "Per-shopper carts, revenue and losses.")
recovery_cart_targets = _report(reports.recovery_cart_targets, "Registered shoppers' abandoned carts to win back.")
quality_score_distribution = _report(reports.quality_score_distribution, "Carts per data quality score and validity.")
daily_reason_trend = _report(reports.daily_reason_trend, "Daily abandoned carts and losses per reason category.")
device_reason_matrix = _report(reports.device_reason_matrix,
                               "Abandoned carts per device type and reason category, with shares per device.")
conversion_cube = _report(reports.conversion_cube, "Conversion and revenue by four dimensions with all their subtotals.")
approx_daily_unique_users = _report(approx.approx_daily_unique_users, "Approximate distinct shoppers per day.")
cart_value_percentiles = _report(approx.cart_value_percentiles, "Approximate median and p90 cart value per group.")


def unique_shoppers_by_range(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """About how many different shoppers were active in every range of dates, answered from a stored sketch per date."""
    store = TableStore(spark, work_folder(spark, "shopper-sketches"))
    reach.store_shopper_sketches(store, _cleaned(spark, folder, now), now)
    return reach.unique_shoppers_by_range(store)


def later_purchase_after_abandonment(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """The shopper's next purchase after each abandoned cart, to tell postponed purchases from lost ones."""
    return timelines.later_purchases(_cleaned(spark, folder, now))


def time_to_next_purchase(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """How long shoppers take to buy again after leaving a cart, by reason."""
    return timelines.time_to_next_purchase(_cleaned(spark, folder, now))


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose sessions overlap, which shows that several people use them at once."""
    return timelines.shared_accounts(_main(spark, folder))


def abandonment_shifts(spark: SparkSession, folder: str, now: dt.datetime = AS_OF, min_gain: float = MIN_GAIN) -> DataFrame:
    """Periods of steady abandonment per device type and product category, to see when a rate shifted."""
    return abandonment_rate_shifts(_cleaned(spark, folder, now), min_gain)


def abandonment_propensity_scores(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Fit the abandonment model on all valid carts, store it, and score every valid cart."""
    return abandonment_propensity(_cleaned(spark, folder, now), work_folder(spark, "propensity-model"))


# -- batch profiling and checks ----------------------------------------------

def _events(spark, folder):
    return _landed(spark, folder).drop("source_file")


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.batch_summary(_events(spark, folder))


def abandonment_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return profile.abandonment_by_device(_events(spark, folder))


def revenue_by_cart_size(spark: SparkSession, folder: str) -> DataFrame:
    return profile.revenue_by_cart_size(_events(spark, folder))


def top_abandonment_reasons(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return profile.top_abandonment_reasons(_events(spark, folder), k)


def recent_runs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return profile.recent_runs(read_table(spark, folder, "etl_run_log"), k)


def landed_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    return checks.landed_batch_validation(_landed(spark, folder))


def event_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.event_rule_violations(_events(spark, folder))


def write_enriched_batch(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    """Write every landed record as this hour's batch files and return what the loader reads back."""
    batch = write_cart_batch(_events(spark, folder), work_folder(spark, "landing"), now)
    return read_cart_files(spark, batch)


def json_roundtrip_check(spark: SparkSession, folder: str, now: dt.datetime = AS_OF) -> DataFrame:
    written = typed_events(_events(spark, folder))
    batch = write_cart_batch(written, work_folder(spark, "roundtrip"), now)
    return profile.roundtrip_check(written, read_cart_files(spark, batch))
