"""Saved responses of the shop's product, user and cart feeds.

Each document is a JSON object holding an array under ``products``, ``users``
or ``carts`` next to paging fields; a document without the key adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.schemas import ENTITIES


def read_entities(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One row per element of the ``kind`` array across all documents under ``path``."""
    element = ENTITIES[kind]
    schema = T.StructType([T.StructField(kind, T.ArrayType(element))])
    docs = (spark.read.schema(schema)
            .option("multiLine", True)
            .option("recursiveFileLookup", True)
            .option("mode", "FAILFAST")
            .json(path))
    return docs.selectExpr(f"inline({kind})")
