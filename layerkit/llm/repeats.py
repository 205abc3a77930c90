"""Remove long byte strings that occur more than once in a corpus.

Every window of the given length is filed under one of its own byte groups,
the one with the smallest hash, so equal windows always share an anchor.
Neighbouring windows with the same anchor form a span.  Spans whose anchor
occurs once cannot repeat; spans that are equal as a whole repeat throughout.
What remains are variants of a text around one anchor: a repetitive
collection, which is indexed by its run-length compressed Burrows-Wheeler
transform.  Matches with the neighbouring suffix are compared only where a run
begins and stream on from there, one byte shorter at each step; matches of the
full length mark the repeats.

Two things are simpler than in a pure index: spans that are equal as a whole are
found by hash and need none, and a task holds the full suffix order of its own
small collection, of which only the match lengths are sampled where runs begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.common import durable, in_pair_blocks
from layerkit.operators.broadcast import bounded_broadcast

#: Bytes hashed at each position to choose anchors.
GRAM = 32
#: Variants of one anchor that are indexed together, and text indexed by one task.
VARIANTS, INDEX_BYTES = 2048, 2 << 20


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _gram_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position on."""
    n = len(data) - GRAM + 1
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = eights * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    hashes = mixed[:n].copy()
    for offset in range(8, GRAM, 8):
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes += mixed[offset : offset + n]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def spans(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each span, its anchor's position and the anchor's hash."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = _gram_hashes(data)
    width = length - GRAM + 1
    # The smallest hash of each window, the leftmost if several: running minima from both ends of fixed blocks.
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.uint64(2**64 - 1))
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    anchors = (np.minimum(backward[:windows], forward[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return first, np.r_[first[1:] - 1, windows - 1], anchors[first], hashes[anchors[first]].view(np.int64)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by multiplying the compared length until all differ."""
    n = len(text)
    rank = text - text.min() + 1
    bits, reach, most = int(rank.max()).bit_length(), 1, int(rank.max())
    while True:
        # Each round compares as many stretches of the last length as fit into one number.
        times = max(2, 63 // bits)
        key = np.zeros(n, np.int64)
        for i in range(times):
            key *= most + 1
            key[: max(0, n - i * reach)] += rank[i * reach :]
        order = np.argsort(key)
        ordered = key[order]
        new = np.r_[1, 1 + np.cumsum(ordered[1:] != ordered[:-1])]
        most = int(new[-1])
        if most == n:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        bits, reach = most.bit_length(), reach * times


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its windows of ``length`` bytes that occur elsewhere in the collection."""
    sizes = [len(t) + 1 for t in texts]
    # A mark of its own ends each text, so that no match runs into the next one.
    joined = np.empty(sum(sizes), np.int64)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    for i, (text, start) in enumerate(zip(texts, starts)):
        joined[start : start + len(text)] = np.frombuffer(text, np.uint8)
        joined[start + len(text)] = 256 + i
    order = suffix_order(joined)
    before = joined[order - 1]  # the Burrows-Wheeler transform
    heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])  # where its runs begin

    # Length of the match with the preceding suffix, for suffixes that head a run.
    here, above = order[heads[1:]], order[heads[1:] - 1]
    match = np.zeros(len(here), np.int64)
    going = np.arange(len(here))
    while len(going):
        a, b = here[going] + match[going], above[going] + match[going]
        same = joined[a] == joined[b]
        going = going[same]
        match[going] += 1
    # A suffix inside a run matches one byte less than the suffix one byte before it in the text.
    sampled = np.full(len(joined), -1, np.int64)
    sampled[order[0]] = 0
    sampled[here] = match
    positions = np.arange(len(joined))
    last = np.maximum.accumulate(np.where(sampled >= 0, positions, 0))
    statistics = np.maximum(sampled[last] - (positions - last), 0)

    repeated = np.zeros(len(joined), bool)
    long = np.flatnonzero(statistics[order] >= length)
    repeated[order[long]] = True
    repeated[order[long - 1]] = True
    return [np.flatnonzero(repeated[s : s + size - 1]) for s, size in zip(starts, sizes)]


def _intervals(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]]


def _document_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of all documents, each with hashes of its text and of the text on both sides of its anchor.

    A window holds at least half of what the anchor leaves of it on one side, so equal
    windows lie in spans that agree on that much before or after the anchor (0: not in the span).
    """
    side = (length - GRAM) // 2

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(7)]
            for doc, text in zip(batch["id"], batch["text"]):
                data = _encoded(text)
                first, last, at, anchors = spans(data, length)
                hashes = [
                    (
                        digest(data[a : b + length]),
                        digest(data[p - side : p]) if a <= p - side else 0,
                        digest(data[p + GRAM : p + GRAM + side]) if p + GRAM + side <= b + length else 0,
                    )
                    for a, b, p in zip(first.tolist(), last.tolist(), at.tolist())
                ]
                whole = np.array(hashes, np.uint64).reshape(-1, 3).view(np.int64)
                for column, values in zip(columns, (np.full(len(first), doc, np.int64), first, last, anchors, *whole.T)):
                    column.append(values)
            yield pd.DataFrame(dict(zip(("id", "first", "last", "anchor", "span", "left", "right"), map(np.concatenate, columns))))

    return docs.mapInPandas(find, "id long, first int, last int, anchor long, span long, left long, right long")


def _variant_matches(docs: DataFrame, variants: DataFrame, length: int) -> DataFrame:
    """Repeated stretches ``(anchor, span, from, to)`` of the ``variants`` (anchor, span, id, first, last) of shared anchors."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = _encoded(text)
                rows.extend((w["anchor"], w["span"], w["block"], data[w["first"] : w["last"] + length]) for w in wanted)
            yield pd.DataFrame(rows, columns=["anchor", "span", "block", "bytes"])

    def index(group: pd.DataFrame) -> pd.DataFrame:
        # A variant that meets others in several blocks must not meet itself.
        group, found = group.drop_duplicates(["anchor", "span"]), []
        for anchor, span, starts in zip(group["anchor"], group["span"], repeated_windows(group["bytes"].tolist(), length)):
            if len(starts):
                found.extend((anchor, span, a, b) for a, b in zip(*map(np.ndarray.tolist, _intervals(starts))))
        return pd.DataFrame(found, columns=["anchor", "span", "from", "to"])

    total = variants.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    blocks = in_pair_blocks(variants, ["anchor"], "span", VARIANTS)
    wanted = blocks.groupBy("id").agg(F.collect_list(F.struct("anchor", "span", "block", "first", "last")).alias("wanted"))
    texts = docs.join(wanted, "id").select("text", "wanted").mapInPandas(cut, "anchor long, span long, block int, bytes binary")
    task = F.pmod(F.xxhash64("anchor", "block"), F.lit(total // INDEX_BYTES + 1))
    return texts.groupBy(task).applyInPandas(index, "anchor long, span long, `from` int, `to` int").distinct()


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` of every document.

    A UTF-8 byte goes if a string of ``length`` bytes around it also starts
    anywhere else, in the same document too; strings are judged on the input,
    overlaps count, and matches never cross documents.  ``kept`` holds the
    remaining bytes, ``n_spans`` counts the maximal removed runs.  Null and short texts lose
    nothing.  Ids are whole numbers and should be unique: rows that repeat an id
    lose what any of them repeats, and rows without an id lose nothing and do not
    count as places where a string occurs.
    """
    # One form of the texts serves both joins below, so that they are shuffled once. No id is the least number.
    nobody = F.lit(-(2**63))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), nobody).alias("id"), "text")
    long_enough = texts.where((F.octet_length("text") >= length) & (F.col("id") != nobody))
    found = durable(_document_spans(long_enough, length))
    variants = durable(
        found.groupBy("anchor", "span").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first", "last", "left", "right")).alias("one"))
    )
    varied = variants.groupBy("anchor").agg(F.count(F.lit(1)).alias("spans")).where("spans > 1").select("anchor")
    varied = durable(variants.join(varied, "anchor").select("anchor", "span", "one.*"))
    halves = F.array(*[F.when(F.col(side) != 0, F.xxhash64(F.lit(side), side)) for side in ("left", "right")])
    sides = varied.select("anchor", "span", F.explode(halves).alias("half")).where("half is not null")
    shared = durable(sides.groupBy("anchor", "half").count().where("count > 1").select("anchor", "half"))
    # One anchor can have very many spans: while the shared halves are few, these stay where they are.
    alike = sides.join(bounded_broadcast(shared), ["anchor", "half"]).select("anchor", "span").distinct()
    compared = durable(varied.join(alike, ["anchor", "span"]).select("anchor", "span", "id", "first", "last"))
    partly = _variant_matches(texts, compared, length)
    wholly = variants.where("n > 1").select("anchor", "span", F.lit(0).alias("from"), (F.col("one.last") - F.col("one.first")).alias("to"))
    removed = (
        found.join(partly.unionByName(wholly), ["anchor", "span"])
        .groupBy("id").agg(F.collect_list(F.struct((F.col("first") + F.col("from")).alias("a"), (F.col("first") + F.col("to") + length).alias("b"))).alias("cuts"))
    )

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, cuts):
            data = _encoded(text)
            if gone is None or not len(gone):
                rows.append((len(data), 0, 0, data))
                continue
            pieces, at, n_spans = [], 0, 0
            end = -1
            for a, b in sorted((c["a"], c["b"]) for c in gone):
                if a > end:
                    n_spans += 1
                    pieces.append(data[max(at, 0) : a])
                end = at = max(end, b)
            kept = b"".join([*pieces, data[at:]])
            rows.append((len(data), len(data) - len(kept), n_spans, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(removed, "id", "left").withColumn("cut", cut("text", "cuts")).select(F.nullif("id", nobody).alias(id_col), "cut.*")


def repeat_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
