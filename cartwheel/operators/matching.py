"""What follow-ups recover, against similar abandoned carts that got none.

Some carts recover without help, so each followed-up cart is set beside one that nobody followed up. A logistic
model first scores how much a cart looks like a followed-up one. Carts are put in order of that score, and of the
closest ones there the one most alike in value, products, session and time is taken.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.merge import rank_key
from cartwheel.operators.timelines import first_sent, followed_up_carts, hour_number, timed_versions
from cartwheel.sources.tables import written

TRAITS = ("cart_value", "product_count", "session_duration_minutes", "event_timestamp")
#: Carts in order of score that are compared on either side of a followed-up one.
NEIGHBOURS = 50
#: Carts that one task puts in order.
CARTS_PER_BIN = 50_000


def traits(version: str) -> list[Column]:
    """What carts are compared by, as numbers; times in seconds."""
    seconds = F.unix_micros(F.col(f"{version}.event_timestamp").cast("timestamp")) / 1e6
    return [(seconds if name == "event_timestamp" else F.col(f"{version}.{name}").cast("double")).alias(name) for name in TRAITS]


def left_alone(versions: DataFrame, actions: DataFrame) -> DataFrame:
    """Abandoned versions of carts without any follow-up, with the time of the next version and whether the cart was bought in the end.

    Of the versions within one hour only the highest-ranked is taken, so a cart has no more of them than the calendar has hours.
    """
    hours = (versions.join(actions.select("cart_id").distinct(), "cart_id", "left_anti")
             .groupBy("cart_id", hour_number(F.col("event_timestamp")).alias("hour"))
             .agg(F.max(rank_key()).alias("left"), F.min("event_timestamp").alias("first")))
    cart = Window.partitionBy("cart_id")
    return (hours.withColumns({"next_at": F.lead("first").over(cart.orderBy("hour")), "last": F.max("left").over(cart)})
            .where("left.abandoned")
            .select("cart_id", "left", "next_at", (F.col("next_at").isNotNull() & ~F.coalesce("last.abandoned", F.lit(False))).alias("recovered")))


def carts_to_match(actions: DataFrame, staged: DataFrame, main: DataFrame) -> DataFrame:
    """Abandoned carts with their ``traits``: ``followed`` is 1 for those with a follow-up (a row for each action) and 0 for those left alone."""
    versions = timed_versions(staged, main)
    followed = followed_up_carts(first_sent(actions), versions).select(
        F.lit(1.0).alias("followed"), "action", "cart_id", F.col("before.event_timestamp").alias("left_at"),
        (F.col("sent_at") - F.col("before.event_timestamp")).alias("wait"), F.lit(None).cast("timestamp_ntz").alias("next_at"),
        (F.col("after").isNotNull() & ~F.coalesce("after.abandoned", F.lit(False))).alias("recovered"), F.struct(*traits("before")).alias("traits"))
    others = left_alone(versions, actions).select(
        F.lit(0.0).alias("followed"), F.lit(None).cast("string").alias("action"), "cart_id", F.col("left.event_timestamp").alias("left_at"),
        F.lit(None).cast(followed.schema["wait"].dataType).alias("wait"), "next_at", "recovered", F.struct(*traits("left")).alias("traits"))
    return written(followed.unionByName(others), "carts-to-match")


def matched_carts(carts: DataFrame, neighbours: int = NEIGHBOURS, carts_per_bin: int = CARTS_PER_BIN) -> DataFrame:
    """Every followed-up cart and action of ``carts_to_match``, and in ``match`` a similar cart that was left alone, or null.

    The match was still abandoned as long after it was left as the other cart was when its follow-up went out.
    What happened later plays no part in the choice. A cart may be the match of several.
    """
    # One row: the number of carts on both sides, and mean and spread of each trait among the followed-up ones.
    chosen = carts.where("followed = 1").select("traits.*")
    scale = chosen.agg(F.count("*").alias("n"), *[f(t).alias(f"{f.__name__}_{t}") for t in TRAITS for f in (F.mean, F.stddev)]).first()
    n_others = carts.where("followed = 0").count()
    usual = [F.coalesce((F.col(f"traits.{t}") - (scale[f"mean_{t}"] or 0.0)) / (scale[f"stddev_{t}"] or 1.0), F.lit(0.0)) for t in TRAITS]
    carts = carts.withColumn("place", F.array(*usual))
    score, bins = F.lit(0.0), 1
    if scale["n"] and n_others:
        rows = carts.select("followed", *[F.col("place")[i].alias(t) for i, t in enumerate(TRAITS)])
        model = LogisticRegression(labelCol="followed", regParam=0.001).fit(VectorAssembler(inputCols=list(TRAITS), outputCol="features").transform(rows))
        score = sum((F.col("place")[i] * float(c) for i, c in enumerate(model.coefficients)), F.lit(0.0))
        bins = (scale["n"] + n_others) // carts_per_bin + 1
    carts = carts.withColumn("score", score)
    cuts = sorted(set(carts.approxQuantile("score", [i / bins for i in range(1, bins)], 0.1 / bins))) if bins > 1 else []
    carts = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="score", outputCol="bin").transform(carts)

    # Followed-up carts among the neighbours are null here, and lists leave them out.
    in_order = Window.partitionBy("bin").orderBy("score", "cart_id", "left_at", "followed", "action")
    other = F.when(F.col("followed") == 0, F.struct("cart_id", "left_at", "next_at", "recovered", "traits", "place"))
    near = F.concat(F.collect_list(other).over(in_order.rowsBetween(-neighbours, -1)), F.collect_list(other).over(in_order.rowsBetween(1, neighbours)))
    stood = F.filter("near", lambda o: o["next_at"].isNull() | (o["next_at"] > o["left_at"] + F.col("wait")))
    apart = lambda o: F.aggregate(F.zip_with(o["place"], F.col("place"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    best = F.array_min(F.transform(stood, lambda o: F.struct(apart(o).alias("apart"), o.alias("cart"))))
    return (carts.withColumn("near", near).where("followed = 1")
            .select("action", "cart_id", "left_at", "recovered", "traits", best["cart"].alias("match"), "wait"))


def group_balance(carts: DataFrame, matched: DataFrame) -> DataFrame:
    """How far the mean of each trait in carts left alone lies from that in followed-up ones, in standard deviations of the latter.

    The row ``before`` compares all carts, the row ``after`` only the matched ones.
    """
    sides = F.array(F.struct(F.lit(1.0).alias("followed"), "traits"), F.struct(F.lit(0.0).alias("followed"), F.col("match.traits").alias("traits")))
    rows = (carts.select(F.lit("before").alias("matching"), "followed", "traits")
            .unionByName(matched.where("match IS NOT NULL").select(F.lit("after").alias("matching"), F.inline(sides))))

    def difference(trait: str) -> Column:
        chosen, other = (F.when(F.col("followed") == side, F.col(f"traits.{trait}")) for side in (1, 0))
        return ((F.mean(other) - F.mean(chosen)) / F.stddev(chosen)).alias(trait)

    return rows.groupBy("matching").agg(*map(difference, TRAITS))


def recovery_rates(matched: DataFrame) -> DataFrame:
    """For each action the share of carts recovered with it, and of their matches recovered without."""
    rate = lambda c: F.avg(F.col(c).cast("int"))
    return (matched.where("match IS NOT NULL").groupBy("action")
            .agg(F.count("*").alias("carts"), rate("recovered").alias("followed_up"), rate("match.recovered").alias("left_alone")))
