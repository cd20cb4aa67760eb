"""Reference SQL (DuckDB) for the stored summaries and the business reports over the cleaned carts."""

from cartwheel.functions import sqltext as q
from cartwheel.functions.rules import (AGE_GROUPS, OLDEST_AGE_GROUP, RECOVERY_ACTIONS, GENERIC_ACTION,
                                       SESSION_BANDS, LONGEST_SESSION, SIZE_ORDER, WEEKDAY_ORDER)
from cartwheel.operators.clean_sql import AS_OF_SQL, CLEANED_CARTS_SQL

AB = "abandoned = true"
DONE = "abandoned = false"


def _with_cleaned(body: str, cleaned: str = CLEANED_CARTS_SQL) -> str:
    return f"WITH cleaned AS ({cleaned})\n{body}"


def _valid(extra: str = "") -> str:
    return "FROM cleaned WHERE has_valid_data" + (f" AND {extra}" if extra else "")


def daily_summary_body(load_date: bool = True) -> str:
    return f"""SELECT transaction_date AS summary_date,
  CAST(COUNT(*) AS BIGINT) AS total_carts,
  {q.count_if(DONE)} AS total_completed_carts,
  {q.count_if(AB)} AS total_abandoned_carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS abandonment_rate,
  {q.percent(q.count_if(DONE), 'COUNT(*)')} AS completion_rate,
  CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
  CAST(SUM(revenue + potential_revenue) AS DECIMAL(18,2)) AS total_potential_revenue,
  CAST(SUM(CASE WHEN {AB} THEN potential_revenue ELSE 0 END) AS DECIMAL(18,2)) AS lost_revenue,
  {q.mean('cart_value', 2, 2, 18)} AS avg_cart_value,
  {q.mean(f'CASE WHEN {DONE} THEN cart_value END', 2, 2, 18)} AS avg_completed_cart_value,
  CAST(COUNT(DISTINCT user_id) AS BIGINT) AS total_users,
  {q.count_if('is_registered_user')} AS registered_user_carts,
  {q.count_if('NOT is_registered_user')} AS guest_user_carts,
  {q.mean('session_duration_minutes', 0, 2, 10)} AS avg_session_duration,
  {q.mean('total_products', 0, 2, 10)} AS avg_products_per_cart{(', ' + AS_OF_SQL + ' AS LoadDate') if load_date else ''}
{_valid()} GROUP BY transaction_date"""


DAILY_SUMMARY_SQL = _with_cleaned(daily_summary_body())

CATEGORY_PERFORMANCE_SQL = _with_cleaned(f"""SELECT category_group, primary_category,
  CAST(COUNT(*) AS BIGINT) AS total_carts,
  {q.count_if(DONE)} AS completed_carts,
  {q.count_if(AB)} AS abandoned_carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS abandonment_rate,
  CAST(SUM(revenue) AS DECIMAL(18,2)) AS total_revenue,
  CAST(SUM(potential_revenue) AS DECIMAL(18,2)) AS potential_revenue,
  CAST(SUM(CASE WHEN {AB} THEN potential_revenue ELSE 0 END) AS DECIMAL(18,2)) AS lost_revenue,
  {q.ratio(q.unscaled_sum('revenue', 2), q.count_if(DONE), 2, 2, 18)} AS revenue_per_completed_cart,
  {q.mean('total_products', 0, 2, 10)} AS avg_products_per_cart,
  {q.mean('avg_product_price', 2, 2, 18)} AS avg_product_price,
  {q.mean('session_duration_minutes', 0, 2, 10)} AS avg_session_duration,
  {AS_OF_SQL} AS LoadDate
{_valid()} GROUP BY category_group, primary_category""")

ABANDONMENT_ANALYSIS_SQL = _with_cleaned(f"""SELECT abandonment_category,
  CAST(COUNT(*) AS BIGINT) AS total_abandoned_carts,
  {q.percent('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS percentage_of_abandonments,
  CAST(SUM(potential_revenue) AS DECIMAL(18,2)) AS total_lost_revenue,
  {q.mean('potential_revenue', 2, 2, 18)} AS avg_lost_cart_value,
  {q.mean('total_products', 0, 2, 10)} AS avg_products_in_cart,
  {q.mean('session_duration_minutes', 0, 2, 10)} AS avg_session_duration,
  {q.count_if("lower(rtrim(device_type)) = 'mobile'")} AS mobile_count,
  {q.count_if("lower(rtrim(device_type)) = 'desktop'")} AS desktop_count,
  {q.count_if("lower(rtrim(device_type)) = 'tablet'")} AS tablet_count,
  {q.count_if('is_registered_user')} AS registered_user_carts,
  {q.count_if('NOT is_registered_user')} AS guest_user_carts,
  {AS_OF_SQL} AS LoadDate
{_valid(AB)} GROUP BY abandonment_category""")


def _m6(expr: str, in_scale: int) -> str:
    return q.mean(expr, in_scale, 6, 22)


def _rev(col: str) -> str:
    return f"CAST(SUM({col}) AS DECIMAL(28,2))"


_lost_units = q.unscaled_sum(f"CASE WHEN {AB} THEN potential_revenue ELSE 0 END", 2)
_pot_units = f"({q.unscaled_sum('revenue', 2)} + {q.unscaled_sum('potential_revenue', 2)})"
EXECUTIVE_SUMMARY_SQL = _with_cleaned(f"""SELECT
  CAST(COUNT(*) AS BIGINT) AS Total_Carts,
  {q.count_if(DONE)} AS Completed_Carts,
  {q.count_if(AB)} AS Abandoned_Carts,
  {q.percent(q.count_if(DONE), 'COUNT(*)')} AS Conversion_Rate,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate,
  CAST(SUM(CASE WHEN {DONE} THEN revenue ELSE 0 END) AS DECIMAL(28,2)) AS Total_Revenue,
  {q.scaled(_lost_units, 2, 28)} AS Lost_Revenue,
  {q.scaled(_pot_units, 2, 28)} AS Total_Potential_Revenue,
  {q.ratio(_lost_units, _pot_units, 0, 2, 5, multiplier=100)} AS Revenue_Loss_Percentage,
  {_m6('cart_value', 2)} AS Avg_Cart_Value,
  {_m6(f'CASE WHEN {DONE} THEN cart_value END', 2)} AS Avg_Completed_Cart_Value,
  {_m6(f'CASE WHEN {AB} THEN cart_value END', 2)} AS Avg_Abandoned_Cart_Value,
  CAST(COUNT(DISTINCT user_id) AS BIGINT) AS Total_Unique_Users,
  {q.count_if('is_registered_user')} AS Registered_User_Carts,
  {q.count_if('NOT is_registered_user')} AS Guest_User_Carts
{_valid()}""")

DAILY_TREND_SQL = _with_cleaned(f"""SELECT transaction_date,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts, {q.count_if(AB)} AS Abandoned_Carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate,
  {_rev('revenue')} AS Daily_Revenue, {_rev('potential_revenue')} AS Daily_Lost_Revenue,
  {_m6('cart_value', 2)} AS Avg_Cart_Value, {_m6('session_duration_minutes', 0)} AS Avg_Session_Duration
{_valid()} GROUP BY transaction_date ORDER BY transaction_date""")

REASON_BREAKDOWN_SQL = _with_cleaned(f"""SELECT abandonment_category,
  CAST(COUNT(*) AS BIGINT) AS Abandoned_Carts,
  {q.percent('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS Percentage,
  {_rev('potential_revenue')} AS Lost_Revenue,
  {_m6('potential_revenue', 2)} AS Avg_Lost_Value,
  {_m6('session_duration_minutes', 0)} AS Avg_Session_Duration,
  {_m6('total_products', 0)} AS Avg_Products
FROM cleaned WHERE {AB} AND abandonment_category <> 'Other'
GROUP BY abandonment_category ORDER BY Lost_Revenue DESC, abandonment_category""")

DEVICE_PERFORMANCE_SQL = _with_cleaned(f"""SELECT device_type,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts, {q.count_if(AB)} AS Abandoned_Carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate,
  {q.percent(q.count_if(DONE), 'COUNT(*)')} AS Conversion_Rate,
  {_rev('revenue')} AS Total_Revenue, {_rev('potential_revenue')} AS Lost_Revenue,
  {_m6('cart_value', 2)} AS Avg_Cart_Value, {_m6('session_duration_minutes', 0)} AS Avg_Session_Duration
{_valid()} GROUP BY device_type ORDER BY Total_Revenue DESC, device_type""")

CATEGORY_REPORT_SQL = _with_cleaned(f"""SELECT category_group, primary_category,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate,
  {_rev('revenue')} AS Total_Revenue, {_rev('potential_revenue')} AS Lost_Revenue,
  {_m6('cart_value', 2)} AS Avg_Cart_Value, {_m6('avg_product_price', 2)} AS Avg_Product_Price,
  {q.ratio(q.unscaled_sum('revenue', 2), q.count_if(DONE), 2, 6, 22)} AS Revenue_Per_Completed_Cart
{_valid("category_group <> 'Other'")} GROUP BY category_group, primary_category
ORDER BY Total_Revenue DESC, category_group, primary_category""")

HOURLY_PERFORMANCE_SQL = _with_cleaned(f"""SELECT transaction_hour,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts, {q.count_if(AB)} AS Abandoned_Carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate,
  {_rev('revenue')} AS Revenue, {_m6('session_duration_minutes', 0)} AS Avg_Session_Duration
{_valid()} GROUP BY transaction_hour ORDER BY transaction_hour""")

_age = "CASE WHEN user_age IS NULL THEN 'Unknown' " + " ".join(
    f"WHEN user_age <= {u} THEN '{label}'" for u, label in AGE_GROUPS) + f" ELSE '{OLDEST_AGE_GROUP}' END"
DEMOGRAPHICS_SQL = _with_cleaned(f"""SELECT {_age} AS Age_Group, user_gender,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate,
  {_rev('revenue')} AS Total_Revenue, {_m6('cart_value', 2)} AS Avg_Cart_Value
{_valid()} GROUP BY 1, 2 ORDER BY 1, 2""")

_size_rank = "CASE " + " ".join(f"WHEN cart_size_category = '{s}' THEN {i}" for i, s in enumerate(SIZE_ORDER, 1)) + " END"
CART_SIZE_REPORT_SQL = _with_cleaned(f"""SELECT cart_size_category,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts, {q.count_if(AB)} AS Abandoned_Carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate,
  {_rev('revenue')} AS Total_Revenue, {_rev('potential_revenue')} AS Lost_Revenue,
  {_m6('cart_value', 2)} AS Avg_Cart_Value, MIN(cart_value) AS Min_Cart_Value, MAX(cart_value) AS Max_Cart_Value
{_valid()} GROUP BY cart_size_category ORDER BY {_size_rank.replace('cart_size_category', 'cart_size_category')} NULLS FIRST, cart_size_category""")

_action = "CASE " + " ".join(f"WHEN abandonment_category = '{c}' THEN '{a}'" for c, a in RECOVERY_ACTIONS.items()) + \
    f" ELSE '{GENERIC_ACTION}' END"
_T = q.unscaled_sum("potential_revenue", 2)
_N = "COUNT(*)"
_priority_num = f"(60000 * CAST({_N} AS HUGEINT) * {_N} + CAST({_T} AS HUGEINT) * {_N} + 4 * CAST({_T} AS HUGEINT))"
RECOVERY_OPPORTUNITIES_SQL = _with_cleaned(f"""SELECT abandonment_category, device_type, cart_size_category,
  CAST(COUNT(*) AS BIGINT) AS Abandoned_Carts,
  {_rev('potential_revenue')} AS Total_Recoverable_Revenue,
  {_m6('potential_revenue', 2)} AS Avg_Cart_Value,
  {q.scaled(q.half_up_div(_priority_num, f'2000 * {_N}'), 2, 10)} AS Priority_Score,
  CAST(SUM(potential_revenue) * CAST(0.25 AS DECIMAL(2,2)) AS DECIMAL(38,4)) AS Estimated_25pct_Recovery,
  {_action} AS Recommended_Action
{_valid(AB)} GROUP BY abandonment_category, device_type, cart_size_category
ORDER BY Priority_Score DESC, abandonment_category, device_type, cart_size_category""")

_band = "CASE " + " ".join(f"WHEN session_duration_minutes <= {u} THEN '{label}'" for u, label in SESSION_BANDS) + \
    f" ELSE '{LONGEST_SESSION}' END"
_band_order = "CASE " + " ".join(f"WHEN session_duration_minutes <= {u} THEN {i}" for i, (u, _) in
                                  enumerate(SESSION_BANDS, 1)) + f" ELSE {len(SESSION_BANDS) + 1} END"
SESSION_IMPACT_SQL = _with_cleaned(f"""SELECT Session_Duration_Range, Total_Carts, Completed_Carts, Conversion_Rate,
  Avg_Cart_Value, Total_Revenue, Avg_Products FROM (
SELECT {_band} AS Session_Duration_Range, {_band_order} AS sort_order,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts,
  {q.percent(q.count_if(DONE), 'COUNT(*)')} AS Conversion_Rate,
  {_m6('cart_value', 2)} AS Avg_Cart_Value, {_rev('revenue')} AS Total_Revenue,
  {_m6('total_products', 0)} AS Avg_Products
{_valid()} GROUP BY 1, 2) ORDER BY sort_order""")

_weekday_pos = "CASE " + " ".join(f"WHEN day_of_week = '{d}' THEN {i}" for i, d in enumerate(WEEKDAY_ORDER, 1)) + " END"
WEEKDAY_HOUR_CONVERSION_SQL = _with_cleaned(f"""SELECT day_of_week, transaction_hour, is_weekend,
  CAST(COUNT(*) AS BIGINT) AS carts, {q.count_if(DONE)} AS completed_carts,
  {q.percent(q.count_if(DONE), 'COUNT(*)')} AS conversion_rate,
  {_rev('revenue')} AS revenue,
  CAST(SUM(CASE WHEN {AB} THEN potential_revenue ELSE 0 END) AS DECIMAL(28,2)) AS lost_revenue
{_valid()} GROUP BY day_of_week, transaction_hour, is_weekend ORDER BY {_weekday_pos}, transaction_hour""")

CUSTOMER_ABANDONMENT_PROFILE_SQL = _with_cleaned(f"""SELECT user_id,
  CAST(COUNT(*) AS BIGINT) AS carts, {q.count_if(DONE)} AS completed_carts, {q.count_if(AB)} AS abandoned_carts,
  {_rev('revenue')} AS revenue,
  CAST(SUM(CASE WHEN {AB} THEN potential_revenue ELSE 0 END) AS DECIMAL(28,2)) AS lost_revenue,
  MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date
{_valid('user_id IS NOT NULL')} GROUP BY user_id""")

_risk = ("CAST(LEAST(0.30 + CASE WHEN cart_value > 500 THEN 0.20 ELSE 0 END"
         " + CASE WHEN product_count > 5 THEN 0.15 ELSE 0 END"
         " + CASE WHEN lower(rtrim(device_type)) = 'mobile' THEN 0.15 ELSE 0 END, 0.95) AS DECIMAL(3,2))")
RECOVERY_CART_TARGETS_SQL = _with_cleaned(f"""SELECT cart_id, user_id, abandonment_category,
  {_action} AS Recommended_Action, potential_revenue, {_risk} AS risk
{_valid(AB + ' AND is_registered_user')} ORDER BY potential_revenue DESC, cart_id""")

QUALITY_SCORE_DISTRIBUTION_SQL = _with_cleaned(f"""SELECT data_quality_score, has_valid_data,
  CAST(COUNT(*) AS BIGINT) AS carts, {q.percent('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS share
FROM cleaned GROUP BY data_quality_score, has_valid_data ORDER BY data_quality_score DESC, has_valid_data DESC""")

DAILY_REASON_TREND_SQL = _with_cleaned(f"""SELECT transaction_date, abandonment_category,
  CAST(COUNT(*) AS BIGINT) AS abandoned_carts, {_rev('potential_revenue')} AS lost_revenue,
  {_m6('session_duration_minutes', 0)} AS avg_session_duration
{_valid(AB)} GROUP BY transaction_date, abandonment_category ORDER BY transaction_date, abandonment_category""")

DEVICE_REASON_MATRIX_SQL = _with_cleaned(f"""SELECT device_type, abandonment_category,
  CAST(COUNT(*) AS BIGINT) AS abandoned_carts,
  {q.percent('COUNT(*)', 'SUM(COUNT(*)) OVER (PARTITION BY device_type)')} AS share_of_device,
  {_rev('potential_revenue')} AS lost_revenue, {_m6('potential_revenue', 2)} AS avg_lost_value
{_valid(AB)} GROUP BY device_type, abandonment_category ORDER BY device_type, abandonment_category""")

CONVERSION_CUBE_SQL = _with_cleaned(f"""SELECT device_type, cart_size_category, is_registered_user, category_group, primary_category,
  CAST(COUNT(*) AS BIGINT) AS Total_Carts, {q.count_if(DONE)} AS Completed_Carts, {q.count_if(AB)} AS Abandoned_Carts,
  {q.percent(q.count_if(AB), 'COUNT(*)')} AS Abandonment_Rate, {q.percent(q.count_if(DONE), 'COUNT(*)')} AS Conversion_Rate,
  {_rev('revenue')} AS Total_Revenue, {_rev('potential_revenue')} AS Lost_Revenue, {_m6('cart_value', 2)} AS Avg_Cart_Value
{_valid()} GROUP BY CUBE (device_type, cart_size_category, is_registered_user, (category_group, primary_category))""")
