"""Near-duplicate documents by the distance of their fingerprints.

A fingerprint has a bit set where more than half of the hashes of a text's
word shingles have it, so texts with most shingles in common differ in few
bits.  Fingerprints within the allowed distance agree in at least one whole
block of bits, which brings them together; inside such a group a table of
distances to fixed pivot fingerprints discards every pair whose distances to
any pivot differ by more than the limit, and only survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.common import durable, in_pair_blocks
from layerkit.llm.components import connected_components

#: Reference fingerprints of the distance tables.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, size=12, dtype=np.uint64, endpoint=False)
#: Fingerprints compared in one place; larger groups are split into pairs of parts.
GROUP_LIMIT = 8192
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, width: int) -> int:
    """64-bit fingerprint of a text's shingles of ``width`` words (0 for no words), as a signed number."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()[min(width, len(words)) - 1 :]
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(stops)
    for first in range(0, n, 1 << 16):
        some = range(first, min(first + (1 << 16), n))
        hashes = np.array([digest(joined[starts[i] : stops[i]], 42) for i in some], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def _links_within(prints: np.ndarray, nodes: np.ndarray, cells: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links (as rows of two nodes) that connect what is within ``max_bits`` in each cell; cells are sorted.

    Small cells give all their links, large ones the links of a search that
    drops each fingerprint once it is reached.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    bounds = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True])
    sizes = np.diff(bounds)
    small = np.repeat(sizes <= 64, sizes)
    for step in range(1, int(sizes[sizes <= 64].max(initial=1))):
        i = np.flatnonzero(small[:-step] & (cells[step:] == cells[:-step]))
        i = i[np.abs(table[i] - table[i + step]).max(axis=1, initial=0) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
        yield np.c_[nodes[i], nodes[i + step]]
    for k in np.flatnonzero(sizes > 64):
        left = np.arange(bounds[k], bounds[k + 1])
        waiting: list[int] = []
        while len(left):
            if not waiting:
                waiting, left = [left[0]], left[1:]
            x = waiting.pop()
            near = left
            for pivot in range(table.shape[1]):
                near = near[np.abs(table[near, pivot] - table[x, pivot]) <= max_bits]
            near = near[np.bitwise_count(prints[near] ^ prints[x]) <= max_bits]
            if len(near):
                yield np.c_[np.full(len(near), nodes[x]), nodes[near]]
                waiting.extend(near.tolist())
                left = np.setdiff1d(left, near, assume_unique=True)


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (fingerprint, node) within ``max_bits`` bits.

    The bits are cut into blocks of which some must agree: one when there are
    few fingerprints, more (in every combination) as their number grows, so
    that groups stay small at any size.  No link between different groups is lost.
    """
    n = prints.count()
    agree = 1
    while n / 2 ** (64 * agree / (max_bits + agree)) > 1024:
        agree += 1
    borders = [round(64 * i / (max_bits + agree)) for i in range(max_bits + agree + 1)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(borders, borders[1:])]
    masks = [reduce(int.__or__, some) for some in combinations(blocks, agree)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    cells = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    placed = in_pair_blocks(prints.withColumn("cell", F.explode(cells)), ["cell"], "fingerprint", GROUP_LIMIT)
    tasks = max(1, n * len(masks) // 50_000)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["cell", "block"])
        # One number for cell and block: a clash would only add comparisons.
        cells = group["cell"].to_numpy() ^ (group["block"].to_numpy().astype(np.int64) << 20)
        order = np.argsort(cells, kind="stable")
        prints = group["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)[order]
        found = list(_links_within(prints, group["node"].to_numpy()[order], cells[order], max_bits))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["a", "b"])

    return (
        placed.groupBy(F.pmod(F.xxhash64("cell", "block"), F.lit(tasks)))
        .applyInPandas(link, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4, id_col: str = "doc_id") -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over such links.  Texts
    without words, null ones too, have fingerprint 0 and link like others.
    Ids are whole numbers; rows with a null id get the component of the rest of
    their fingerprint.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    marked = durable(docs.select(id_col, prints("text").alias("fingerprint")))
    distinct = durable(marked.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("node")))
    links = fingerprint_links(distinct.where("node is not null"), max_bits)
    parts = connected_components(links).withColumnRenamed("node", "linked")
    groups = distinct.join(parts, F.col("node") == F.col("linked"), "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
