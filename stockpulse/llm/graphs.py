"""Connected components, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored


def components_of_pairs(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of rows ``a`` and ``b``, pair by pair; ``root`` names each row's smallest member."""
    while len(a):
        a, b = root[a], root[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        apart = low != high
        a, b = low[apart], high[apart]
        np.minimum.at(root, b, a)
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reached) for every node of the links ``a``, ``b``.

    In each pass every node links to the smallest node among its neighbours
    and itself, first its larger neighbours and then its smaller ones, which
    turns each component into a star in few passes.  The links of each pass are
    written to shared storage, so a lost executor costs one pass at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = larger.groupBy("a").agg(F.min("b").alias("least"))
        rest = larger.join(smaller, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(rest.unionByName(smaller.withColumnRenamed("least", "b")).distinct(), "links")
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
