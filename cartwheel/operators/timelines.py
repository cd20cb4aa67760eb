"""What happened next: successive versions of a cart, later purchases of a shopper, carts after a follow-up.

One shopper account or one cart may own a large share of all rows. Timelines are
therefore ordered hour by hour: a window runs over the rows of one hour, and a
second one over one row for each hour, whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.joins import lookup_join
from cartwheel.operators.merge import rank_key, rank_order
from cartwheel.schemas import EVENT_COLUMNS
from cartwheel.sources.landing import typed_events

#: Stands for the hour of rows without a time, which come before all others.
NO_HOUR = -(1 << 40)


def hour_number(when: Column) -> Column:
    """Hours from 1970 to a zone-free time."""
    return F.coalesce(F.unix_date(F.to_date(when)).cast("long") * 24 + F.hour(when), F.lit(NO_HOUR))


def cart_version_history(staged: DataFrame) -> DataFrame:
    """Every version of every cart with ``version_no``, ``valid_to`` (the next version's time) and ``is_current``.

    ``staged`` holds typed events and their ``source_file``. A cart has one
    version for each file, its highest-ranked record there. Versions are numbered from the lowest
    rank up, equal ones by file name. Rows without a ``cart_id`` are left out.
    """
    in_file = Window.partitionBy("cart_id", "source_file").orderBy(*rank_order())
    versions = (staged.where(F.col("cart_id").isNotNull()).select(*EVENT_COLUMNS, "source_file")
                .withColumn("__rank", F.row_number().over(in_file)).where("__rank = 1").drop("__rank")
                .withColumn("__hour", hour_number(F.col("event_timestamp"))))
    hours = versions.groupBy("cart_id", "__hour").agg(F.count("*").alias("__n"), F.min("event_timestamp").alias("__first"))
    by_hour = Window.partitionBy("cart_id").orderBy("__hour")
    hours = hours.select(
        F.col("cart_id").alias("__cart"), F.col("__hour").alias("__h"), "__n",
        F.coalesce(F.sum("__n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.lead("__first").over(by_hour).alias("__next"))
    in_hour = Window.partitionBy("cart_id", "__hour").orderBy(rank_key().asc(), F.col("source_file").asc())
    placed = (versions.withColumns({"__place": F.row_number().over(in_hour), "__lead": F.lead("event_timestamp").over(in_hour)})
              .join(hours, (F.col("cart_id") == F.col("__cart")) & (F.col("__hour") == F.col("__h"))))
    last = F.col("__place") == F.col("__n")
    return placed.select(
        *EVENT_COLUMNS, "source_file", (F.col("__before") + F.col("__place")).cast("int").alias("version_no"),
        F.when(last, F.col("__next")).otherwise(F.col("__lead")).alias("valid_to"),
        (last & F.col("__next").isNull()).alias("is_current"))


def later_purchases(cleaned: DataFrame) -> DataFrame:
    """Every abandoned cart with the same shopper's next completed cart, if there is one.

    Only valid carts with a shopper and a time count. The next purchase is
    strictly later; of several at one time, the lowest ``cart_id``.
    """
    purchase = F.when(~F.col("abandoned"), F.struct("event_timestamp", "cart_id", "revenue"))
    carts = (cleaned.where("has_valid_data AND user_id IS NOT NULL AND event_timestamp IS NOT NULL")
             .select("cart_id", "user_id", "abandoned", "abandonment_category", "event_timestamp", "potential_revenue",
                     hour_number(F.col("event_timestamp")).alias("hour"), purchase.alias("purchase")))
    later_hours = Window.partitionBy("user_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (carts.groupBy("user_id", "hour").agg(F.min("purchase").alias("first"))
             .select("user_id", "hour", F.min("first").over(later_hours).alias("later")))
    same_hour = F.expr("""min(purchase) OVER (PARTITION BY user_id, hour ORDER BY event_timestamp DESC
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)""")
    found = (carts.withColumn("soon", same_hour).where("abandoned").join(hours, ["user_id", "hour"])
             .withColumn("next", F.coalesce("soon", "later")))
    return found.select(
        "cart_id", "user_id", "abandonment_category", F.col("event_timestamp").alias("left_at"),
        F.col("potential_revenue").alias("lost_revenue"), F.col("next.cart_id").alias("next_cart_id"),
        F.col("next.event_timestamp").alias("next_purchase_at"), F.col("next.revenue").alias("next_revenue"))


def first_sent(actions: DataFrame) -> DataFrame:
    """When each kind of follow-up was first sent for a cart."""
    return (actions.where(F.col("sent_at").isNotNull())
            .groupBy("cart_id", F.coalesce("action", F.lit("Unknown")).alias("action")).agg(F.min("sent_at").alias("sent_at")))


def timed_versions(staged: DataFrame, main: DataFrame) -> DataFrame:
    """Landed and stored versions of carts that have an id and a time."""
    return typed_events(staged).unionByName(typed_events(main)).where("cart_id IS NOT NULL AND event_timestamp IS NOT NULL")


def followed_up_carts(sent: DataFrame, versions: DataFrame, join_options: dict | None = None) -> DataFrame:
    """The abandoned carts of ``sent`` with their highest-ranked version up to that time (``before``) and beyond it (``after``, or null)."""
    # One row per cart, so that a cart with very many versions can be spread over tasks.
    by_cart = sent.groupBy(F.col("cart_id").alias("a_cart_id")).agg(F.collect_list(F.struct("action", "sent_at")).alias("sent"))
    state = rank_key()
    return (lookup_join(versions, by_cart, "cart_id", "a_cart_id", "inner", **(join_options or {}))
            .select("cart_id", "event_timestamp", state.alias("state"), F.inline("sent"))
            .groupBy("cart_id", "action", "sent_at")
            .agg(F.max(F.when(F.col("event_timestamp") <= F.col("sent_at"), F.col("state"))).alias("before"),
                 F.max(F.when(F.col("event_timestamp") > F.col("sent_at"), F.col("state"))).alias("after"))
            .where("before.abandoned"))


def recovery_uplift(actions: DataFrame, staged: DataFrame, main: DataFrame, join_options: dict | None = None) -> DataFrame:
    """For each kind of follow-up: carts followed up and recovered, and what they had lost before and after.

    A cart counts once for an action, from the first time that it was sent. Its
    state before and after is its highest-ranked version up to that time and
    beyond it; a cart without a later version stays as it was. Only carts that were abandoned count as followed up.
    """
    sent = first_sent(actions)
    sides = followed_up_carts(sent, timed_versions(staged, main), join_options).withColumn("after", F.coalesce("after", "before"))
    recovered = ~F.coalesce("after.abandoned", F.lit(False))
    money = {
        "lost_before": F.col("before.potential_revenue"),
        "lost_after": F.when(~recovered, F.col("after.potential_revenue")),
        "recovered_lost_before": F.when(recovered, F.col("before.potential_revenue")),
        "recovered_revenue": F.when(recovered, F.col("after.revenue")),
    }
    totals = sides.groupBy("action").agg(F.count("*").alias("followed_up_carts"), F.count_if(recovered).alias("recovered_carts"),
                                         *[F.sum(value).alias(name) for name, value in money.items()])
    return sent.select("action").distinct().join(totals, "action", "left").select(
        "action", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("followed_up_carts", "recovered_carts")],
        *[F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(c) for c in money])


def time_to_next_purchase(cleaned: DataFrame) -> DataFrame:
    """For each abandonment reason, the estimated share of carts whose shopper has not bought again after so many days.

    This is the Kaplan-Meier estimate: a shopper who has not returned yet counts as being away for as long as
    the data reach, and then leaves the count. There is a row for each number of whole days after which somebody returned.
    """
    carts = later_purchases(cleaned)
    end = cleaned.where("has_valid_data AND user_id IS NOT NULL").agg(F.max("event_timestamp").alias("end"))
    waited = F.coalesce("next_purchase_at", "end") - F.col("left_at")
    # The last time is a single row.
    by_day = (carts.join(F.broadcast(end)).select("abandonment_category", F.extract(F.lit("DAY"), waited).cast("int").alias("days"), "next_cart_id")
              .groupBy("abandonment_category", "days").agg(F.count("*").alias("carts"), F.count("next_cart_id").alias("returned")))
    # From here on there is a row for each reason and day.
    reason = Window.partitionBy("abandonment_category")
    left = by_day.withColumn("at_risk", F.sum("carts").over(reason.orderBy(F.desc("days")))).where("returned > 0")
    stays = F.collect_list(1 - F.col("returned") / F.col("at_risk")).over(reason.orderBy("days"))
    return left.select("abandonment_category", "days", "at_risk", "returned", F.aggregate(stays, F.lit(1.0), lambda a, b: a * b).alias("share_away"))


def shared_accounts(main: DataFrame) -> DataFrame:
    """For each account its sessions, how many of them overlap another one, the most at one time, and since when.

    A session ends at the cart's event time and lasts its minutes; sessions that only touch do not overlap. Each
    session is dealt to the hours that it reaches into and compared there, so an account with very many sessions is worked on by many tasks.
    """
    start = F.col("event_timestamp") - F.make_dt_interval(mins=F.col("session_duration_minutes"))
    sessions = (main.where("user_id IS NOT NULL AND event_timestamp IS NOT NULL AND session_duration_minutes > 0")
                .select("user_id", "cart_id", start.alias("start"), F.col("event_timestamp").alias("end")))
    hours = F.sequence(F.date_trunc("hour", "start").cast("timestamp_ntz"), F.date_trunc("hour", F.col("end") - F.expr("INTERVAL '0.000001' SECOND")).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    parts = sessions.withColumn("hour", F.explode(hours))

    in_hour = Window.partitionBy("user_id", "hour")
    in_order = in_hour.orderBy("start", "end", "cart_id")
    overlaps = ((F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"))
                | (F.lead("start").over(in_order) < F.col("end")))
    counted = (parts.select("user_id", "cart_id", F.coalesce(overlaps, F.lit(False)).alias("overlaps"))
               .groupBy("user_id", "cart_id").agg(F.max("overlaps").alias("overlaps"))
               .groupBy("user_id").agg(F.count("*").alias("sessions"), F.count_if("overlaps").alias("overlapping_sessions")))

    # One more from the start on, one less from the end on; at one moment the ends come first.
    steps = parts.select("user_id", "hour", F.inline(F.array(
        F.struct(F.greatest("start", "hour").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    running = F.sum("step").over(in_hour.orderBy("at", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    most = (steps.select("user_id", "hour", F.struct((-running).alias("less"), "at").alias("most"))
            .groupBy("user_id").agg(F.min("most").alias("most")).select(F.col("user_id").alias("account"), "most"))
    return (counted.join(most, F.col("user_id") == F.col("account"))
            .select("user_id", "sessions", "overlapping_sessions", (-F.col("most.less")).alias("most_at_once"), F.col("most.at").alias("most_since")))
