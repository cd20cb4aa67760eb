"""Products that shoppers leave behind together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.enrich import priced_cart_lines
from cartwheel.sources.tables import written

LEAST_CARTS, ONE_CART_IN = 5, 2000


def products_left_together(carts: DataFrame, products: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every set of two or more products that enough abandoned carts hold: ``products``, ``carts`` and ``lift``.

    Enough is 5 carts, or one in 2000 if that is more. ``lift`` compares the set's share of the carts with what its products' own
    shares would give by chance. Products that the catalog lacks do not count, nor do quantities and repeated lines.
    Prefix trees count the sets; Spark builds one for each group of products.
    """
    left = sessions.where("abandoned").select("cart_id")
    lines = priced_cart_lines(carts, products).where("matched").select("cart_id", "product_id")
    baskets = written(lines.join(left, "cart_id", "left_semi").groupBy("cart_id").agg(F.collect_set("product_id").alias("items")).select("items"), "baskets")
    n = baskets.count()
    least = max(LEAST_CARTS, -(-n // ONE_CART_IN))
    # Half a cart less, so that rounding the share up again gives the same number of carts.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    sets = written(found.select(F.array_sort("items").alias("products"), F.col("freq").alias("carts")), "product-sets")
    single = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("product"), (F.col("carts") / n).alias("share"))
    together = sets.where(F.size("products") > 1)
    chance = F.aggregate(F.array_sort(F.collect_list("share")), F.lit(1.0), lambda a, b: a * b)
    return (together.select("products", "carts", F.explode("products").alias("product")).join(single, "product")
            .groupBy("products", "carts").agg((F.col("carts") / n / chance).alias("lift")))
