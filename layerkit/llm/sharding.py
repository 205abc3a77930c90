"""Pack indivisible groups of documents into shards of fixed capacity.

Groups (documents with equal texts) are packed largest first, each into the
fullest shard that still has room for it, found in a balanced tree of the
remaining capacities.  Only groups that matter for the balance are packed one
by one; the many small ones are first gathered by hash into bundles, so the
number of packed items is bounded whatever the number of documents.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.common import durable, given, set_apart

#: Packed items per shard: single groups and bundles of small ones, each at most this many.
ITEMS_PER_SHARD = 256


class CapacityTree:
    """Balanced search tree (a treap) of the remaining capacities of open shards."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(0)

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(left, [(room, shard), self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest ``(room, shard)`` with room for ``size``."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            return None
        node = right
        while node[2]:
            node = node[2]
        found = node[0]
        _, rest = self._split(right, (found[0], found[1] + 1))
        self._root = self._merge(left, rest)
        return found

    def _split(self, node, key):
        """Subtrees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            node[3] = low
            return node, high
        low, high = self._split(node[2], key)
        node[2] = high
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[int]:
    """Shard of each item, for ``sizes`` in falling order; opens as few shards of ``capacity`` as best fit finds.

    An item larger than the capacity gets a shard of its own.
    """
    tree, opened, shards = CapacityTree(), 0, []
    for size in sizes:
        room, shard = tree.take_tightest(size) or (None, None)
        if shard is None:
            room, shard = max(capacity, size), opened
            opened += 1
        tree.add(room - size, shard)
        shards.append(shard)
    return shards


def even_packing(sizes: list[int], n_shards: int) -> list[int]:
    """Shards 0 to ``n_shards`` - 1 for falling ``sizes``.

    Searches, to a hundredth of a percent, for the smallest capacity at which best fit needs no more shards.
    """
    if not sizes:
        return []
    low = max(max(sizes), math.ceil(sum(sizes) / n_shards))
    high = low + max(sizes)
    while high - low > low // 10_000:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle)) < n_shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)


def assign_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    Shards hold nearly equal bytes and equal texts share a shard; a group larger
    than an even share keeps a shard to itself.  ``slot`` numbers a shard's rows
    from 0 without gaps, in hash order.  A null text counts as an empty one.
    Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot")
    columns, docs = docs.columns, set_apart(docs)
    text, id_col = F.coalesce(F.col("own_text"), F.lit("")), f"own_{id_col}"
    group, size = F.xxhash64(text), F.octet_length(text).cast("long") + 1
    groups = durable(docs.select(group.alias("text_group"), size.alias("size")).groupBy("text_group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    total, rows = groups.agg(F.sum("size"), F.sum("n")).first()
    if not total:
        return docs.select(*given(columns), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    # At most n_items groups are this large; the others are gathered into n_items bundles.
    n_items = n_shards * ITEMS_PER_SHARD
    bundle = F.pmod("text_group", F.lit(n_items))
    large = groups.where(F.col("size") >= total / n_items).select(F.col("text_group").alias("item"), "size", F.lit(True).alias("single"))
    small = groups.where(F.col("size") < total / n_items).groupBy(bundle.alias("item")).agg(F.sum("size").alias("size")).withColumn("single", F.lit(False))
    items = sorted(map(tuple, large.unionByName(small).collect()), key=lambda r: (-r[1], r[0], r[2]))
    packed = [(item, single, shard) for (item, _, single), shard in zip(items, even_packing([r[1] for r in items], n_shards))]
    spark = docs.sparkSession
    placed = spark.createDataFrame(packed, "item long, single boolean, to_shard int")
    singles = F.broadcast(placed.where("single").select(F.col("item").alias("single_group"), F.col("to_shard").alias("single_shard")))
    bundles = F.broadcast(placed.where("not single").select(F.col("item").alias("bundle"), F.col("to_shard").alias("bundle_shard")))

    def with_shard(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("text_group", group)
            .join(singles, F.col("text_group") == F.col("single_group"), "left")
            .join(bundles, F.pmod("text_group", F.lit(n_items)) == F.col("bundle"), "left")
            .withColumn("shard", F.coalesce("single_shard", "bundle_shard"))
            .withColumn("order_key", F.xxhash64(F.col(id_col), F.col("text_group")))
            .withColumn("slice", F.shiftrightunsigned("order_key", 64 - bits))
            .drop("single_group", "single_shard", "bundle", "bundle_shard")
        )

    # Number the rows slice by slice, each slice from the count of those before it.
    bits = max(1, math.ceil(math.log2(rows) / 2))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        with_shard(docs.select(id_col, "own_text")).groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot"))
    )
    in_slice = Window.partitionBy("shard", "slice").orderBy("order_key", id_col)
    # What is derived from the text comes first, so that the text itself only moves if it is asked for.
    measured = with_shard(docs.withColumns({"size": size, "text_crc32": F.crc32(text.cast("binary"))}))
    return (
        measured.withColumn("place", F.row_number().over(in_slice))
        .join(offsets, ["shard", "slice"])
        .select(*given(columns), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).cast("long").alias("slot"))
    )


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among eight of nearly equal bytes, and its slot there."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
