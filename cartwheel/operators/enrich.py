"""Price and enrich nested carts into 19-field cart events.

Lines are exploded in place (no shuffle), looked up against the product
catalog with a size-checked broadcast (or a salted shuffle when the catalog
is large), and folded back to one row per cart by a single aggregation on
``cart_id`` whose partial step runs before the shuffle. The per-cart result
stays hash-partitioned on ``cart_id``, so the session join reuses that
partitioning; the user lookup is skew-aware because a shared kiosk account
owns a large share of carts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.joins import lookup_join
from cartwheel.functions.rules import abandonment_risk, cart_size, discounted_price
from cartwheel.schemas import EVENT_COLUMNS
from cartwheel.session import ntz

UNKNOWN = "Unknown"


def cart_lines(carts: DataFrame, keep_empty: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per cart line (``line_no`` from 0); NULL quantity becomes 0.

    With ``keep_empty`` a cart without lines still gives one row with NULL
    ``line_no`` and ``product_id``. Cart columns named in ``carry`` are
    repeated on every line.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return (carts.select(F.col("id").alias("cart_id"), *carry, explode("products").alias("line_no", "line"))
            .select("cart_id", *carry, F.col("line_no").cast("int").alias("line_no"),
                    F.col("line.id").alias("product_id"),
                    F.coalesce(F.col("line.quantity"), F.lit(0)).cast("int").alias("quantity")))


def cart_line_totals(carts: DataFrame) -> DataFrame:
    """Recount lines and units from the nested list and compare with the totals the source sent."""
    lines = F.when(F.col("products").isNull(), F.lit(0)).otherwise(F.size("products")).cast("int")
    units = F.aggregate(F.coalesce(F.col("products"), F.array().cast("array<struct<id:bigint,quantity:int>>")),
                        F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)).cast("long"))
    return carts.select(
        F.col("id").alias("cart_id"), lines.alias("line_count"), units.alias("unit_count"),
        ((lines == F.col("totalProducts")) & (units == F.col("totalQuantity"))).alias("totals_match"))


def priced_products(products: DataFrame) -> DataFrame:
    """Catalog rows as lookup entries: unit price after discount and the stored category."""
    return products.select(
        F.col("id").alias("p_id"),
        discounted_price(F.col("price"), F.col("discountPercentage")).alias("unit_price"),
        F.col("category").alias("p_category"),
        F.lit(True).alias("p_matched"),
    )


def priced_cart_lines(carts: DataFrame, products: DataFrame, keep_empty: bool = False,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Each line with ``matched``, ``unit_price``, ``line_total`` and ``category`` (NULL when unmatched)."""
    lines = cart_lines(carts, keep_empty=keep_empty, carry=carry)
    seed = F.xxhash64("cart_id", "line_no")
    joined = lookup_join(lines, priced_products(products), "product_id", "p_id", "left", salt_seed=seed)
    matched = F.coalesce(F.col("p_matched"), F.lit(False))
    return joined.select(
        "cart_id", *carry, "line_no", "product_id", "quantity",
        matched.alias("matched"),
        F.col("unit_price"),
        (F.col("unit_price").cast("decimal(24,6)") * F.col("quantity")).cast("decimal(38,6)").alias("line_total"),
        F.col("p_category").alias("category"),
    )


def cart_rollup(carts: DataFrame, products: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per cart: exact total, matched units, rounded value, average unit price, size band and primary category.

    One aggregation over the priced lines; carts without lines or matches get
    total 0, 'Small' and 'Unknown'. Cart columns in ``carry`` ride along
    (one value per cart, as cart ids are unique), so callers need no second
    scan and join of the carts.
    """
    lines = priced_cart_lines(carts, products, keep_empty=True, carry=carry)
    zero = F.lit(0).cast("decimal(38,6)")
    agg = lines.groupBy("cart_id").agg(
        *[F.any_value(c).alias(c) for c in carry],
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("line_total"))), zero).cast("decimal(38,6)").alias("cart_total"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("quantity"))), F.lit(0)).cast("int").alias("product_count"),
        F.mode(F.when(F.col("matched"), F.coalesce(F.col("category"), F.lit(UNKNOWN))), True).alias("mode_category"),
    )
    avg_price = F.when(F.col("product_count") > 0,
                       F.round(F.col("cart_total").cast("decimal(24,6)") / F.col("product_count"), 2))
    return agg.select(
        "cart_id", *carry, "cart_total", "product_count",
        F.round(F.col("cart_total"), 2).cast("decimal(18,2)").alias("cart_value"),
        F.coalesce(avg_price, F.lit(0)).cast("decimal(18,2)").alias("avg_product_price"),
        cart_size(F.col("cart_total")).alias("cart_size_category"),
        F.coalesce(F.col("mode_category"), F.lit(UNKNOWN)).alias("primary_category"),
    )


def user_profiles(carts: DataFrame, users: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Each cart with its shopper's name, age and gender; unknown or missing users are 'Unknown'.

    ``keys``: the carts' ``userId`` values, where they can be read without working out ``carts``.
    """
    profiles = users.select(
        F.col("id").alias("u_id"),
        F.concat_ws(" ", F.col("firstName"), F.col("lastName")).alias("u_name"),
        F.col("age").alias("u_age"), F.col("gender").alias("u_gender"), F.lit(True).alias("u_matched"))
    joined = lookup_join(carts, profiles, "userId", "u_id", "left", salt_seed=F.xxhash64("id"), keys=keys)
    matched = F.coalesce(F.col("u_matched"), F.lit(False))
    return joined.select(
        "*",
        F.when(matched, F.col("u_name")).otherwise(F.lit(UNKNOWN)).alias("user_name"),
        F.when(matched, F.col("u_age")).alias("user_age"),
        F.when(matched, F.col("u_gender")).alias("user_gender"),
    ).drop("u_id", "u_name", "u_age", "u_gender", "u_matched")


def risk_scores(carts: DataFrame, products: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per cart: additive abandonment risk from value, units and the session's device."""
    rollup = cart_rollup(carts, products)
    dev = sessions.select(F.col("cart_id").alias("s_cart_id"), "device_type")
    joined = rollup.join(dev, rollup["cart_id"] == dev["s_cart_id"], "left")
    return joined.select("cart_id", abandonment_risk(F.col("cart_total"), F.col("product_count"),
                                                     F.col("device_type")).alias("risk"))


def product_losses(carts: DataFrame, products: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per catalog product: carts, units and revenue, and how much of each shoppers left behind; largest loss first.

    Units are added up before the catalog is joined, as every unit of a
    product has the same price, so a best-selling product is one row there. Carts without a session count as completed.
    """
    left = sessions.where("abandoned").select(F.col("cart_id").alias("s_cart_id"), F.lit(True).alias("left"))
    in_cart = (cart_lines(carts, keep_empty=False).groupBy("cart_id", "product_id").agg(F.sum("quantity").alias("units"))
               .join(left, F.col("cart_id") == F.col("s_cart_id"), "left"))
    abandoned = F.col("left").isNotNull()
    sold = in_cart.groupBy("product_id").agg(
        F.count("*").alias("carts"), F.count_if(abandoned).alias("abandoned_carts"), F.sum("units").alias("units"),
        F.sum(F.when(abandoned, F.col("units")).otherwise(0)).alias("abandoned_units"))
    priced = products.select(F.col("id"), "title", "category", discounted_price(F.col("price"), F.col("discountPercentage"))
                             .cast("decimal(18,6)").alias("unit_price"))
    money = lambda units: F.round(F.col("unit_price") * units.cast("decimal(19,0)"), 2).cast("decimal(28,2)")
    return (sold.join(priced, F.col("product_id") == F.col("id"))
            .select("product_id", "title", "category", "carts", "abandoned_carts", "units", "abandoned_units",
                    money(F.col("units") - F.col("abandoned_units")).alias("revenue"), money(F.col("abandoned_units")).alias("lost_revenue"))
            .orderBy(F.desc("lost_revenue"), "product_id"))


def enrich_carts(carts: DataFrame, products: DataFrame, users: DataFrame, sessions: DataFrame | None,
                 now: dt.datetime) -> DataFrame:
    """The 19-field cart event of every raw cart, exactly one per cart.

    Device, session length, outcome, reason and event time come from the
    cart's session row; without one they are NULL and the event time is
    ``now`` truncated to whole seconds. Only abandoned carts keep a reason;
    revenue goes to ``revenue`` unless the cart was abandoned.
    """
    valued = (cart_rollup(carts, products, carry=("userId", "totalProducts", "totalQuantity"))
              .withColumnRenamed("cart_id", "id"))
    if sessions is not None:
        sess_cols = {c for c in sessions.columns}
        sess = sessions.select(
            F.col("cart_id").alias("s_cart_id"), "device_type", "session_duration_minutes", "abandoned",
            "abandonment_reason",
            (F.col("event_timestamp") if "event_timestamp" in sess_cols
             else F.lit(None).cast("timestamp_ntz")).alias("s_event_timestamp"))
        valued = valued.join(sess, valued["id"] == sess["s_cart_id"], "left").drop("s_cart_id")
    else:
        valued = valued.select(
            "*", F.lit(None).cast("string").alias("device_type"),
            F.lit(None).cast("int").alias("session_duration_minutes"),
            F.lit(None).cast("boolean").alias("abandoned"), F.lit(None).cast("string").alias("abandonment_reason"),
            F.lit(None).cast("timestamp_ntz").alias("s_event_timestamp"))
    profiled = user_profiles(valued, users, keys=carts.select("userId"))
    fallback = ntz(now.replace(microsecond=0))
    out = profiled.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("user_id"),
        F.col("totalProducts").alias("total_products"), F.col("totalQuantity").alias("total_quantity"),
        "cart_value", "product_count", "avg_product_price",
        "user_name", "user_age", "user_gender", "device_type", "session_duration_minutes",
        F.coalesce(F.col("s_event_timestamp"), fallback).alias("event_timestamp"),
        "abandoned", "abandonment_reason", "cart_size_category", "primary_category",
    )
    return split_revenue(out).select(*EVENT_COLUMNS)


def split_revenue(events: DataFrame) -> DataFrame:
    """Completed (or unknown) carts book their value as revenue, abandoned ones as potential revenue.

    Only abandoned carts keep an abandonment reason.
    """
    abandoned = F.coalesce(F.col("abandoned"), F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")
    value = F.col("cart_value")
    return events.withColumns({
        "abandonment_reason": F.when(F.col("abandoned") == F.lit(True), F.col("abandonment_reason")),
        "revenue": F.when(abandoned, zero).otherwise(value),
        "potential_revenue": F.when(abandoned, value).otherwise(zero),
    })
