"""Business reports over the cleaned carts.

Every report is a filter, one grouped aggregation and a sort; the sorts run
on a few dozen grouped rows. Averages are exact and rounded half up to six
places, rates to two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import (count_if, exact_mean, percent, ratio, scaled, sum_if,
                                          unscaled_sum, half_up_div)
from cartwheel.functions.rules import (abandonment_risk, age_group, recommended_action, session_band,
                                       session_band_order, size_rank, weekday_position)
from cartwheel.operators.summaries import is_abandoned, is_completed, share_of_total, valid_rows


def _n():
    return F.count(F.lit(1))


def _sum28(col: str):
    return F.sum(col).cast("decimal(28,2)")


def _mean6(col: str, in_scale: int):
    return exact_mean(F.col(col), in_scale, 6, 22)


def executive_summary(cleaned: DataFrame) -> DataFrame:
    """One row over all valid carts; on no rows, counts of carts and users are 0 and the rest NULL."""
    rows = valid_rows(cleaned)
    rev = unscaled_sum(F.col("revenue"), 2)
    pot = unscaled_sum(F.col("potential_revenue"), 2)
    lost = unscaled_sum(F.when(is_abandoned(), F.col("potential_revenue")).otherwise(F.lit(0)), 2)
    agg = rows.agg(
        _n().alias("Total_Carts"),
        count_if(is_completed()).alias("Completed_Carts"),
        count_if(is_abandoned()).alias("Abandoned_Carts"),
        F.sum(F.when(is_completed(), F.col("revenue")).otherwise(F.lit(0))).cast("decimal(28,2)").alias("Total_Revenue"),
        lost.alias("__lost"),
        (rev + pot).alias("__total_pot"),
        _mean6("cart_value", 2).alias("Avg_Cart_Value"),
        exact_mean(F.when(is_completed(), F.col("cart_value")), 2, 6, 22).alias("Avg_Completed_Cart_Value"),
        exact_mean(F.when(is_abandoned(), F.col("cart_value")), 2, 6, 22).alias("Avg_Abandoned_Cart_Value"),
        F.count_distinct("user_id").alias("Total_Unique_Users"),
        count_if(F.col("is_registered_user")).alias("Registered_User_Carts"),
        count_if(~F.col("is_registered_user")).alias("Guest_User_Carts"),
    )
    total = F.col("Total_Carts")
    return agg.select(
        "Total_Carts", "Completed_Carts", "Abandoned_Carts",
        percent(F.col("Completed_Carts"), total).alias("Conversion_Rate"),
        percent(F.col("Abandoned_Carts"), total).alias("Abandonment_Rate"),
        "Total_Revenue",
        scaled(F.col("__lost"), 2, 28).alias("Lost_Revenue"),
        scaled(F.col("__total_pot"), 2, 28).alias("Total_Potential_Revenue"),
        ratio(F.col("__lost"), F.col("__total_pot"), 0, 2, 5, multiplier=100).alias("Revenue_Loss_Percentage"),
        "Avg_Cart_Value", "Avg_Completed_Cart_Value", "Avg_Abandoned_Cart_Value",
        "Total_Unique_Users", "Registered_User_Carts", "Guest_User_Carts",
    )


def daily_trend(cleaned: DataFrame) -> DataFrame:
    n = _n()
    return (valid_rows(cleaned).groupBy("transaction_date").agg(
        n.alias("Total_Carts"),
        count_if(is_completed()).alias("Completed_Carts"),
        count_if(is_abandoned()).alias("Abandoned_Carts"),
        percent(count_if(is_abandoned()), n).alias("Abandonment_Rate"),
        _sum28("revenue").alias("Daily_Revenue"),
        _sum28("potential_revenue").alias("Daily_Lost_Revenue"),
        _mean6("cart_value", 2).alias("Avg_Cart_Value"),
        _mean6("session_duration_minutes", 0).alias("Avg_Session_Duration"),
    ).orderBy("transaction_date"))


def reason_breakdown(cleaned: DataFrame) -> DataFrame:
    """Abandoned carts per reason category except Other, valid or not, largest loss first."""
    rows = cleaned.filter(is_abandoned() & (F.col("abandonment_category") != F.lit("Other")))
    grouped = rows.groupBy("abandonment_category").agg(
        _n().alias("Abandoned_Carts"),
        _sum28("potential_revenue").alias("Lost_Revenue"),
        _mean6("potential_revenue", 2).alias("Avg_Lost_Value"),
        _mean6("session_duration_minutes", 0).alias("Avg_Session_Duration"),
        _mean6("total_products", 0).alias("Avg_Products"),
    )
    return grouped.select(
        "abandonment_category", "Abandoned_Carts", share_of_total("Abandoned_Carts").alias("Percentage"),
        "Lost_Revenue", "Avg_Lost_Value", "Avg_Session_Duration", "Avg_Products",
    ).orderBy(F.col("Lost_Revenue").desc(), F.col("abandonment_category").asc())


def device_performance(cleaned: DataFrame) -> DataFrame:
    n = _n()
    return (valid_rows(cleaned).groupBy("device_type").agg(
        n.alias("Total_Carts"),
        count_if(is_completed()).alias("Completed_Carts"),
        count_if(is_abandoned()).alias("Abandoned_Carts"),
        percent(count_if(is_abandoned()), n).alias("Abandonment_Rate"),
        percent(count_if(is_completed()), n).alias("Conversion_Rate"),
        _sum28("revenue").alias("Total_Revenue"),
        _sum28("potential_revenue").alias("Lost_Revenue"),
        _mean6("cart_value", 2).alias("Avg_Cart_Value"),
        _mean6("session_duration_minutes", 0).alias("Avg_Session_Duration"),
    ).orderBy(F.col("Total_Revenue").desc(), F.col("device_type").asc()))


def category_report(cleaned: DataFrame) -> DataFrame:
    n = _n()
    rows = valid_rows(cleaned).filter(F.col("category_group") != F.lit("Other"))
    return (rows.groupBy("category_group", "primary_category").agg(
        n.alias("Total_Carts"),
        count_if(is_completed()).alias("Completed_Carts"),
        percent(count_if(is_abandoned()), n).alias("Abandonment_Rate"),
        _sum28("revenue").alias("Total_Revenue"),
        _sum28("potential_revenue").alias("Lost_Revenue"),
        _mean6("cart_value", 2).alias("Avg_Cart_Value"),
        _mean6("avg_product_price", 2).alias("Avg_Product_Price"),
        ratio(unscaled_sum(F.col("revenue"), 2), count_if(is_completed()), 2, 6, 22)
        .alias("Revenue_Per_Completed_Cart"),
    ).orderBy(F.col("Total_Revenue").desc(), "category_group", "primary_category"))


def hourly_performance(cleaned: DataFrame) -> DataFrame:
    n = _n()
    return (valid_rows(cleaned).groupBy("transaction_hour").agg(
        n.alias("Total_Carts"),
        count_if(is_completed()).alias("Completed_Carts"),
        count_if(is_abandoned()).alias("Abandoned_Carts"),
        percent(count_if(is_abandoned()), n).alias("Abandonment_Rate"),
        _sum28("revenue").alias("Revenue"),
        _mean6("session_duration_minutes", 0).alias("Avg_Session_Duration"),
    ).orderBy("transaction_hour"))


def demographics(cleaned: DataFrame) -> DataFrame:
    n = _n()
    return (valid_rows(cleaned)
            .groupBy(age_group(F.col("user_age")).alias("Age_Group"), "user_gender").agg(
                n.alias("Total_Carts"),
                count_if(is_completed()).alias("Completed_Carts"),
                percent(count_if(is_abandoned()), n).alias("Abandonment_Rate"),
                _sum28("revenue").alias("Total_Revenue"),
                _mean6("cart_value", 2).alias("Avg_Cart_Value"),
            ).orderBy("Age_Group", "user_gender"))


def cart_size_report(cleaned: DataFrame) -> DataFrame:
    n = _n()
    grouped = valid_rows(cleaned).groupBy("cart_size_category").agg(
        n.alias("Total_Carts"),
        count_if(is_completed()).alias("Completed_Carts"),
        count_if(is_abandoned()).alias("Abandoned_Carts"),
        percent(count_if(is_abandoned()), n).alias("Abandonment_Rate"),
        _sum28("revenue").alias("Total_Revenue"),
        _sum28("potential_revenue").alias("Lost_Revenue"),
        _mean6("cart_value", 2).alias("Avg_Cart_Value"),
        F.min("cart_value").alias("Min_Cart_Value"),
        F.max("cart_value").alias("Max_Cart_Value"),
    )
    return grouped.orderBy(size_rank(F.col("cart_size_category")).asc_nulls_first(), "cart_size_category")


def priority_score(n, total_cents):
    """n * 0.3 + total / 1000 * 0.5 + mean / 100 * 0.2 with mean = total / n, exact, half up to 2 places.

    In hundredths: (60000 n^2 + T n + 4 T) / (2000 n), T being the total in cents.
    """
    wide = "decimal(38,0)"
    nn = n.cast(wide)
    t = total_cents.cast(wide)
    num = F.lit(60000).cast(wide) * nn * nn + t * nn + F.lit(4).cast(wide) * t
    return scaled(half_up_div(num, F.lit(2000).cast(wide) * nn), 2, 10)


def recovery_opportunities(cleaned: DataFrame) -> DataFrame:
    rows = valid_rows(cleaned).filter(is_abandoned())
    grouped = rows.groupBy("abandonment_category", "device_type", "cart_size_category").agg(
        _n().alias("Abandoned_Carts"),
        unscaled_sum(F.col("potential_revenue"), 2).alias("__total"),
        _mean6("potential_revenue", 2).alias("Avg_Cart_Value"),
    )
    total = scaled(F.col("__total"), 2, 28)
    return grouped.select(
        "abandonment_category", "device_type", "cart_size_category", "Abandoned_Carts",
        total.alias("Total_Recoverable_Revenue"),
        "Avg_Cart_Value",
        priority_score(F.col("Abandoned_Carts"), F.col("__total")).alias("Priority_Score"),
        (total * F.lit("0.25").cast("decimal(2,2)")).cast("decimal(38,4)").alias("Estimated_25pct_Recovery"),
        recommended_action(F.col("abandonment_category")).alias("Recommended_Action"),
    ).orderBy(F.col("Priority_Score").desc(), "abandonment_category", "device_type", "cart_size_category")


def session_impact(cleaned: DataFrame) -> DataFrame:
    n = _n()
    minutes = F.col("session_duration_minutes")
    grouped = valid_rows(cleaned).groupBy(
        session_band(minutes).alias("Session_Duration_Range"), session_band_order(minutes).alias("__order")).agg(
        n.alias("Total_Carts"),
        count_if(is_completed()).alias("Completed_Carts"),
        percent(count_if(is_completed()), n).alias("Conversion_Rate"),
        _mean6("cart_value", 2).alias("Avg_Cart_Value"),
        _sum28("revenue").alias("Total_Revenue"),
        _mean6("total_products", 0).alias("Avg_Products"),
    )
    return grouped.orderBy("__order").drop("__order")


def weekday_hour_conversion(cleaned: DataFrame) -> DataFrame:
    n = _n()
    grouped = valid_rows(cleaned).groupBy("day_of_week", "transaction_hour", "is_weekend").agg(
        n.alias("carts"),
        count_if(is_completed()).alias("completed_carts"),
        percent(count_if(is_completed()), n).alias("conversion_rate"),
        _sum28("revenue").alias("revenue"),
        sum_if(is_abandoned(), F.col("potential_revenue")).cast("decimal(28,2)").alias("lost_revenue"),
    )
    return (grouped.orderBy(weekday_position(F.col("day_of_week")), "transaction_hour")
            .select("day_of_week", "transaction_hour", "is_weekend", "carts", "completed_carts",
                    "conversion_rate", "revenue", "lost_revenue"))


def customer_abandonment_profile(cleaned: DataFrame) -> DataFrame:
    """Per shopper; the partial aggregate collapses a heavy account before the shuffle."""
    rows = valid_rows(cleaned).filter(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        _n().alias("carts"),
        count_if(is_completed()).alias("completed_carts"),
        count_if(is_abandoned()).alias("abandoned_carts"),
        _sum28("revenue").alias("revenue"),
        sum_if(is_abandoned(), F.col("potential_revenue")).cast("decimal(28,2)").alias("lost_revenue"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def recovery_cart_targets(cleaned: DataFrame) -> DataFrame:
    rows = valid_rows(cleaned).filter(is_abandoned() & F.col("is_registered_user"))
    return rows.select(
        "cart_id", "user_id", "abandonment_category",
        recommended_action(F.col("abandonment_category")).alias("Recommended_Action"),
        "potential_revenue",
        abandonment_risk(F.col("cart_value"), F.col("product_count"), F.col("device_type")).alias("risk"),
    ).orderBy(F.col("potential_revenue").desc(), F.col("cart_id").asc())


def quality_score_distribution(cleaned: DataFrame) -> DataFrame:
    grouped = cleaned.groupBy("data_quality_score", "has_valid_data").agg(_n().alias("carts"))
    return (grouped.select("data_quality_score", "has_valid_data", "carts",
                           share_of_total("carts").alias("share"))
            .orderBy(F.col("data_quality_score").desc(), F.col("has_valid_data").desc()))


def daily_reason_trend(cleaned: DataFrame) -> DataFrame:
    rows = valid_rows(cleaned).filter(is_abandoned())
    return (rows.groupBy("transaction_date", "abandonment_category").agg(
        _n().alias("abandoned_carts"),
        _sum28("potential_revenue").alias("lost_revenue"),
        _mean6("session_duration_minutes", 0).alias("avg_session_duration"),
    ).orderBy("transaction_date", "abandonment_category"))


def device_reason_matrix(cleaned: DataFrame) -> DataFrame:
    """Valid abandoned carts per device type and reason category, with each cell's share of its device."""
    from pyspark.sql import Window
    rows = valid_rows(cleaned).filter(is_abandoned())
    grouped = rows.groupBy("device_type", "abandonment_category").agg(
        _n().alias("abandoned_carts"),
        _sum28("potential_revenue").alias("lost_revenue"),
        _mean6("potential_revenue", 2).alias("avg_lost_value"),
    )
    device_total = F.sum("abandoned_carts").over(Window.partitionBy("device_type"))
    return (grouped.select("device_type", "abandonment_category", "abandoned_carts",
                           percent(F.col("abandoned_carts"), device_total).alias("share_of_device"),
                           "lost_revenue", "avg_lost_value")
            .orderBy("device_type", "abandonment_category"))


def conversion_cube(cleaned: DataFrame) -> DataFrame:
    """Carts, conversion and revenue by device, cart size, registered or guest shopper and category, with the subtotals of every choice of these.

    NULL in a dimension stands for all its values. Carts are counted once, by
    all dimensions; the subtotals add up those few rows. A category and its group count as one dimension.
    """
    category = F.struct("category_group", "primary_category").alias("category")
    finest = valid_rows(cleaned).groupBy("device_type", "cart_size_category", "is_registered_user", category).agg(
        _n().alias("carts"), count_if(is_completed()).alias("completed"), count_if(is_abandoned()).alias("abandoned"),
        _sum28("revenue").alias("revenue"), _sum28("potential_revenue").alias("lost"), _sum28("cart_value").alias("value"))
    n = F.sum("carts")
    return finest.cube("device_type", "cart_size_category", "is_registered_user", "category").agg(
        n.alias("Total_Carts"), F.sum("completed").alias("Completed_Carts"), F.sum("abandoned").alias("Abandoned_Carts"),
        percent(F.sum("abandoned"), n).alias("Abandonment_Rate"), percent(F.sum("completed"), n).alias("Conversion_Rate"),
        _sum28("revenue").alias("Total_Revenue"), _sum28("lost").alias("Lost_Revenue"),
        ratio(unscaled_sum(F.col("value"), 2), n, 2, 6, 22).alias("Avg_Cart_Value"),
    ).where("Total_Carts > 0").select("device_type", "cart_size_category", "is_registered_user", "category.*", "Total_Carts", "Completed_Carts", "Abandoned_Carts",
                                      "Abandonment_Rate", "Conversion_Rate", "Total_Revenue", "Lost_Revenue", "Avg_Cart_Value")
