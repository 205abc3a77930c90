"""Find benchmark passages in training documents with a positional index.

Training documents are indexed where they lie: every batch of a task stores,
for each term, the positions at which it occurs.  A phrase is answered from
its rarest term: that posting list, shifted to where the phrase would start,
is intersected with the shifted lists of the other terms, rarest first, and
most phrases are ruled out by their first lists.  Nothing is shuffled; the
benchmark travels to the index in blocks of proven size, one at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.common import given, set_apart, stored

#: Most bytes of benchmark text in one broadcast block.
BLOCK_BYTES = 16 << 20
#: Upper-case letters become lower case; other ASCII characters but digits and letters part words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PhraseSet:
    """Distinct phrases of ``length`` words from items (shorter items: the item), with their items."""

    def __init__(self, items: Sequence[tuple[str, str | None]], length: int) -> None:
        phrases: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - length + 1) if words else 0):
                phrases[tuple(words[i : i + length])].add(item)
        self.length = length
        self.terms = {w: i for i, w in enumerate(sorted({w for p in phrases for w in p}))}
        self.phrases = [([self.terms[w] for w in p], sorted(items)) for p, items in phrases.items()]
        self._padded = np.array([p + p[-1:] * (length - len(p)) for p, _ in self.phrases], np.int32).reshape(-1, length)

    def possible(self, index: PositionalIndex) -> Iterator[tuple[list[int], list[str]]]:
        """The phrases all of whose terms occur in the index."""
        return (self.phrases[i] for i in np.flatnonzero((index.counts[self._padded] > 0).all(axis=1)))


class PositionalIndex:
    """Posting lists of a batch of texts for a fixed vocabulary."""

    def __init__(self, texts: Sequence[str | None], terms: dict[bytes, int], gap: int) -> None:
        ids, self.starts, self.n_words, at = [], [], [], 0
        for text in texts:
            words = words_of(text)
            ids.append(np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words)))
            ids.append(np.full(gap, -1, np.int32))  # so that no phrase crosses into the next text
            self.starts.append(at)
            self.n_words.append(len(words))
            at += len(words) + gap
        tokens = np.concatenate(ids) if ids else np.empty(0, np.int32)
        known = np.flatnonzero(tokens >= 0)
        self.size = at
        self._positions = known[np.argsort(tokens[known], kind="stable")]
        self.counts = np.bincount(tokens[known], minlength=len(terms))
        self._bounds = np.r_[0, np.cumsum(self.counts)].tolist()

    def find(self, phrase: Sequence[int], slack: int = 0) -> np.ndarray:
        """Starts of the phrase; with ``slack``, of places where each term is within so many words of its own."""
        counts = self.counts[phrase]
        if not counts.min():
            return np.empty(0, np.int64)
        starts = None
        for i in np.argsort(counts, kind="stable").tolist():
            postings = self._positions[self._bounds[phrase[i]] : self._bounds[phrase[i] + 1]]
            if starts is None:
                starts = postings - i
            else:
                nearest = postings[np.minimum(np.searchsorted(postings, starts + i - slack), len(postings) - 1)]
                starts = starts[np.abs(nearest - starts - i) <= slack]
            if not len(starts):
                break
        return starts


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, slack: int = 0, item_id: str = "item_id"
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``near_items``.

    A document word is hit inside any occurrence of ``length`` consecutive words
    of a benchmark text (of the whole text if it has fewer).  ``items`` lists the
    ids, as text, of those that occur; ``near_items`` those of which a phrase
    occurs with every word at most ``slack`` words out of place (none if 0).
    Null texts have no words, items without words or id are never found, and
    repeated items count once.  Columns of these names in ``docs`` are replaced.

    Only one block of the benchmark is in memory at a time: a larger benchmark takes
    several passes, between which the documents and what was found are stored.
    """
    docs = docs.drop("n_words", "n_hit", "items", "near_items")
    items = benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("item"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1
    columns, none = given(docs.columns), F.array()
    found = set_apart(docs).withColumns({"hits": none.cast("array<int>"), "items": none.cast("array<string>"), "near_items": none.cast("array<string>")})
    own = found.columns[: len(columns)]
    for k in range(n_blocks):
        in_block = items.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == k)
        block = docs.sparkSession.sparkContext.broadcast(PhraseSet([tuple(r) for r in in_block.collect()], length))
        found = found.withColumn("found", _search(block, length, slack)("own_text", "hits", "items", "near_items"))
        found = found.select(*[F.col(f"`{c}`") for c in own], "found.*")
        if k < n_blocks - 1:
            found = stored(found)
            block.destroy()
    return found.select(*columns, "n_words", "n_hit", "items", "near_items")


def _search(block: Broadcast, length: int, slack: int) -> Callable[..., Column]:
    """Adds what a block of phrases finds in each text to what is known: hit stretches ``[from, to, from, to, ...]`` and items."""

    @F.pandas_udf("n_words int, n_hit int, hits array<int>, items array<string>, near_items array<string>")
    def search(texts: pd.Series, hits: pd.Series, items: pd.Series, near_items: pd.Series) -> pd.DataFrame:
        phrases = block.value
        index = PositionalIndex(texts.tolist(), phrases.terms, length + 2 * slack)
        starts, known = np.array(index.starts, np.int64), [tuple(map(set, pair)) for pair in zip(items, near_items)]
        edges = np.zeros(index.size + 1, np.int32)
        for start, stretches in zip(index.starts, hits):
            for i, at in enumerate(stretches):
                edges[start + at] += -1 if i % 2 else 1
        for phrase, owners in phrases.possible(index):
            exact = index.find(phrase)
            edges[exact] += 1
            edges[exact + len(phrase)] -= 1
            near = index.find(phrase, slack) if slack else exact[:0]
            for kind, places in enumerate((exact, near + slack)):
                for doc in set((np.searchsorted(starts, places, "right") - 1).tolist()):
                    known[doc][kind].update(owners)
        hit = np.cumsum(edges) > 0
        changes = np.flatnonzero(np.diff(hit, prepend=False))  # where hit stretches begin and end, in turn
        bounds = np.searchsorted(changes, np.r_[starts, index.size + 1])
        stretches = [changes[a:b] - start for a, b, start in zip(bounds, bounds[1:], index.starts)]
        return pd.DataFrame(
            {
                "n_words": index.n_words,
                "n_hit": [int((s[1::2] - s[::2]).sum()) for s in stretches],
                "hits": stretches,
                "items": [sorted(exact) for exact, _ in known],
                "near_items": [sorted(near) for _, near in known],
            }
        )

    return search


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
