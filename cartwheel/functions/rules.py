"""Business rules as column expressions.

Each rule is plain data (keyword lists, slug groups, thresholds) turned into
one ``when`` chain, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(col: Column) -> Column:
    """Text as compared by the shop's reporting database: case and trailing blanks ignored."""
    return F.lower(F.rtrim(col))


# Reason categories: checked in this order, first keyword hit wins (case-insensitive containment).
REASON_RULES: list[tuple[tuple[str, ...], str]] = [
    (("price", "cost"), "Price/Cost Related"),
    (("checkout", "complicated"), "Checkout Issues"),
    (("browsing",), "Just Browsing"),
    (("compare",), "Comparison Shopping"),
    (("security", "payment"), "Security/Payment Concerns"),
    (("account",), "Account Issues"),
]
COMPLETED_CART = "Completed Cart"
OTHER_REASON = "Other"


def abandonment_category(abandoned: Column, reason: Column) -> Column:
    """Reason category of a cart: completed, one of the keyword groups, or Other."""
    text = F.lower(reason)
    expr = F.when(F.coalesce(abandoned, F.lit(False)) == F.lit(False), F.lit(COMPLETED_CART))
    for words, label in REASON_RULES:
        hit = None
        for w in words:
            c = text.contains(w)
            hit = c if hit is None else (hit | c)
        expr = expr.when(F.coalesce(hit, F.lit(False)), F.lit(label))
    return expr.otherwise(F.lit(OTHER_REASON))


# Business category groups and the product category slugs that belong to them.
CATEGORY_GROUPS: dict[str, tuple[str, ...]] = {
    "Electronics": ("smartphones", "laptops", "tablets", "mobile-accessories"),
    "Fashion & Beauty": (
        "mens-shirts", "mens-shoes", "mens-watches", "womens-bags", "womens-dresses",
        "womens-jewellery", "womens-shoes", "womens-watches", "tops", "sunglasses",
        "beauty", "fragrances", "skin-care",
    ),
    "Groceries": ("groceries",),
    "Home & Kitchen": ("kitchen-accessories", "home-decoration", "furniture"),
    "Automotive": ("vehicle", "motorcycle"),
}
UNCATEGORIZED = "Uncategorized"
OTHER_GROUP = "Other"


def is_missing_category(category: Column) -> Column:
    """NULL or 'Unknown' (case and trailing blanks ignored)."""
    return category.isNull() | (folded(category) == F.lit("unknown"))


def category_group(category: Column) -> Column:
    """Business group of a product category slug."""
    key = folded(category)
    expr = F.when(is_missing_category(category), F.lit(UNCATEGORIZED))
    for group, slugs in CATEGORY_GROUPS.items():
        expr = expr.when(key.isin(*slugs), F.lit(group))
    return expr.otherwise(F.lit(OTHER_GROUP))


def cleaned_category(category: Column) -> Column:
    return F.when(is_missing_category(category), F.lit(UNCATEGORIZED)).otherwise(category)


# Follow-up action per reason category; anything else gets the generic email.
RECOVERY_ACTIONS: dict[str, str] = {
    "Price/Cost Related": "Offer discount coupons or free shipping",
    "Checkout Issues": "Simplify checkout process",
    "Security/Payment Concerns": "Add trust badges and security info",
    "Just Browsing": "Send reminder emails with cart",
}
GENERIC_ACTION = "Generic follow-up email"


def recommended_action(category: Column) -> Column:
    expr = None
    for cat, action in RECOVERY_ACTIONS.items():
        expr = F.when(category == cat, F.lit(action)) if expr is None else expr.when(category == cat, F.lit(action))
    return expr.otherwise(F.lit(GENERIC_ACTION))


# Cart size bands on the unrounded cart total: (upper bound exclusive, label).
SIZE_BANDS: list[tuple[int, str]] = [(100, "Small"), (300, "Medium"), (600, "Large")]
LARGEST_SIZE = "Extra Large"
SIZE_ORDER = ["Small", "Medium", "Large", "Extra Large"]


def cart_size(total: Column) -> Column:
    expr = None
    for bound, label in SIZE_BANDS:
        cond = total < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LARGEST_SIZE))


def size_rank(size: Column) -> Column:
    """1-4 for the known bands, NULL for any other value (which sorts first)."""
    expr = None
    for i, label in enumerate(SIZE_ORDER, start=1):
        expr = F.when(size == label, F.lit(i)) if expr is None else expr.when(size == label, F.lit(i))
    return expr


# Additive abandonment risk: base, then increments, capped.
RISK_BASE = Decimal("0.30")
RISK_HIGH_VALUE = (500, Decimal("0.20"))
RISK_MANY_UNITS = (5, Decimal("0.15"))
RISK_MOBILE = Decimal("0.15")
RISK_CAP = Decimal("0.95")


def abandonment_risk(total: Column, units: Column, device: Column) -> Column:
    """Risk score in decimal(3,2): more value, more units and mobile raise it."""
    def dec(v: Decimal) -> Column:
        return F.lit(v).cast("decimal(3,2)")

    zero = dec(Decimal("0.00"))
    risk = (
        dec(RISK_BASE)
        + F.when(F.coalesce(total > F.lit(RISK_HIGH_VALUE[0]), F.lit(False)), dec(RISK_HIGH_VALUE[1])).otherwise(zero)
        + F.when(F.coalesce(units > F.lit(RISK_MANY_UNITS[0]), F.lit(False)), dec(RISK_MANY_UNITS[1])).otherwise(zero)
        + F.when(F.coalesce(folded(device) == F.lit("mobile"), F.lit(False)), dec(RISK_MOBILE)).otherwise(zero)
    )
    return F.least(risk, dec(RISK_CAP)).cast("decimal(3,2)")


# Shopper age groups on the cleaned integer age: (upper bound inclusive, label).
AGE_GROUPS: list[tuple[int, str]] = [(24, "18-24"), (34, "25-34"), (44, "35-44")]
OLDEST_AGE_GROUP = "45+"


def age_group(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit("Unknown"))
    for upper, label in AGE_GROUPS:
        expr = expr.when(age <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(OLDEST_AGE_GROUP))


# Session length bands in minutes: (upper bound inclusive, label); NULL and longer go last.
SESSION_BANDS: list[tuple[int, str]] = [(5, "0-5 mins"), (15, "6-15 mins"), (30, "16-30 mins")]
LONGEST_SESSION = "30+ mins"


def session_band(minutes: Column) -> Column:
    expr = None
    for upper, label in SESSION_BANDS:
        cond = minutes <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LONGEST_SESSION))


def session_band_order(minutes: Column) -> Column:
    expr = None
    for i, (upper, _) in enumerate(SESSION_BANDS, start=1):
        cond = minutes <= F.lit(upper)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(SESSION_BANDS) + 1))


# English weekday names indexed by Spark's dayofweek (1 = Sunday).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# Monday-first order for calendar reports.
WEEKDAY_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_name(day: Column) -> Column:
    """English weekday of a date, without going through any time zone."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(day))


def weekday_position(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_ORDER]), name)


def is_weekend(day: Column) -> Column:
    return F.dayofweek(day).isin(1, 7)


def discounted_price(price: Column, pct: Column) -> Column:
    """price - price * pct / 100, exact in decimals; NULL inputs count as 0."""
    p = F.coalesce(price.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    d = F.coalesce(pct.cast("decimal(9,2)"), F.lit(0).cast("decimal(9,2)"))
    return (p - p * d / F.lit(100)).cast("decimal(38,6)")


# Load-file name pattern of the hourly batches (glob form and regex form).
# A file compressed with gzip has .gz after its name.
BATCH_FILE_GLOB = "enriched_carts_*.json{,.gz}"
BATCH_FILE_REGEX = r"^enriched_carts_.*\.json$"
BATCH_TIME_REGEX = r"^enriched_carts_(\d{8}_\d{6})\.json$"


def file_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def matches_batch_pattern(path: Column) -> Column:
    return file_name(path).rlike(BATCH_FILE_REGEX)
