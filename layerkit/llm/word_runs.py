"""Find periodic runs of words: stretches that repeat a phrase back to back.

Every run holds a Lyndon word as its repeated phrase, under the order of words
or under the reverse order.  The grouping phase of a suffix sorter gives the
longest Lyndon word at each place directly: suffixes start in groups by first
word, and groups pass from the greatest to the least, each one lengthening the
words that end where its own begin.  Each such word is then extended to both
sides as far as its text goes on with the same period, which takes a few
comparisons of doubling length; stretches of two periods or more are the runs.

Most text repeats nothing.  A run of ``min_length`` words repeats some group of half
as many words, so places that no repeated group covers are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of repetitive text that are searched together.
CHUNK_WORDS = 200_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def lyndon_lengths(text: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place."""
    n = len(text)
    lengths = np.ones(n, np.int64)
    ranks = sorted(set(text))
    number = {value: i for i, value in enumerate(ranks)}
    group_of = [number[value] for value in text]
    members: list[list[int]] = [[] for _ in ranks]
    for i, group in enumerate(group_of):
        members[group].append(i)
    word = [1] * len(ranks)  # length of the word that a group's suffixes share
    below = list(range(-1, len(ranks) - 1))
    above = [*range(1, len(ranks)), -1]
    # Places whose group has not passed yet, linked in both directions.
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    group = len(ranks) - 1
    while group >= 0:
        size, pointed = word[group], {}
        for i in members[group]:
            if group_of[i] != group:
                continue  # moved to a higher group
            lengths[i] = size
            before, after = left[i], right[i]
            if after < n:
                left[after] = before
            if before >= 0:
                right[before] = after
                pointed[before] = pointed.get(before, 0) + 1
        # The word at ``before`` goes on with the words of this group; the more of them, the greater it is.
        moves: dict[tuple[int, int], list[int]] = {}
        for before, times in pointed.items():
            moves.setdefault((-times, group_of[before]), []).append(before)
        for times, old in sorted(moves):
            new = len(members)
            members.append(moves[times, old])
            word.append(word[old] - times * size)
            below.append(old)
            above.append(above[old])
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
            for before in members[new]:
                group_of[before] = new
        group = below[group]
    return lengths


class Extensions:
    """How far a text goes on equally from two places, to the right and to the left."""

    def __init__(self, text: np.ndarray) -> None:
        self.n = len(text)
        self.ranks = [np.unique(text, return_inverse=True)[1]]
        while (size := 1 << len(self.ranks)) <= self.n:
            # Numbers for the stretches of ``size`` words, from those of their halves.
            last = self.ranks[-1]
            pairs = last[: self.n - size + 1] * (int(last.max()) + 1) + last[size // 2 :][: self.n - size + 1]
            found, rank = np.unique(pairs, return_inverse=True)
            if len(found) == len(pairs):
                break
            self.ranks.append(rank)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` > ``a`` on."""
        b = b.copy()
        distance, start = b - a, b.copy()
        for level in range(len(self.ranks) - 1, -1, -1):
            fits = np.flatnonzero(b + (1 << level) <= self.n)
            rank, at = self.ranks[level], b[fits]
            b[fits[rank[at] == rank[at - distance[fits]]]] += 1 << level
        return b - start

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words before ``a`` and ``b`` > ``a``."""
        a = a.copy()
        distance, start = b - a, a.copy()
        for level in range(len(self.ranks) - 1, -1, -1):
            fits = np.flatnonzero(a >= 1 << level)
            rank, at = self.ranks[level], a[fits] - (1 << level)
            a[fits[rank[at] == rank[at + distance[fits]]]] -= 1 << level
        return start - a


def find_runs(pieces: list[np.ndarray], min_length: int) -> np.ndarray:
    """``(piece, start, length, period)`` of every run in the pieces, which are texts of numbers from 0 on."""
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    joined = np.concatenate([part for i, p in enumerate(pieces) for part in (p, [-1 - i])])  # a mark of its own ends each piece
    extensions, most, found = Extensions(joined), int(joined.max()), []
    for ordered in (joined, most - joined):
        # A mark is less than any word under both orders, so no Lyndon word crosses it.
        period = lyndon_lengths(np.where(joined < 0, -1, ordered).tolist())
        at = np.flatnonzero((joined >= 0) & (np.arange(len(joined)) + period < len(joined)))
        period = period[at]
        before = extensions.left(at, at + period)
        length = before + period + extensions.right(at, at + period)
        keep = length >= np.maximum(min_length, 2 * period)
        found.append(np.stack([(at - before)[keep], length[keep], period[keep]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    piece = np.searchsorted(starts, runs[:, 0], "right") - 1
    return np.c_[piece, runs[:, 0] - starts[piece], runs[:, 1:]]


def repetitive_stretches(codes: np.ndarray, group: int) -> list[tuple[int, int]]:
    """Stretches ``(from, to)`` covered by groups of consecutive words that occur more than once."""
    n = len(codes) - group + 1
    if n < 2:
        return []
    hashes = np.zeros(n, np.uint64)
    for i in range(group):
        hashes = (hashes + codes[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    if not len(same):
        return []
    repeated = np.unique(np.r_[order[same], order[same + 1]])
    breaks = np.flatnonzero(np.diff(repeated) > group)
    return list(zip(repeated[np.r_[0, breaks + 1]].tolist(), (repeated[np.r_[breaks, len(repeated) - 1]] + group).tolist()))


def text_runs(texts: Iterable[list[bytes]], min_length: int) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of the runs in each text, a list of words; one text is held at a time."""
    runs: list[list[tuple[int, int, int]]] = []
    pieces, places = [], []

    def search() -> None:
        if pieces:
            for piece, start, length, period in find_runs(pieces, min_length).tolist():
                text, offset = places[piece]
                runs[text].append((offset + start, length, period))
        pieces.clear()
        places.clear()

    pending = 0
    for i, words in enumerate(texts):
        runs.append([])
        if len(words) < min_length:
            continue
        numbers: dict[bytes, int] = {}
        codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
        for start, end in repetitive_stretches(codes, (min_length + 1) // 2):
            if end - start >= min_length:
                pieces.append(codes[start:end])
                places.append((i, start))
                pending += end - start
        if pending > CHUNK_WORDS:
            search()
            pending = 0
    search()
    return [sorted(found, key=lambda r: (r[0], r[2])) for found in runs]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run repeats."""
    if runs:
        depth = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id") -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists start, length and period of each periodic run of words, by
    start and period: a stretch of at least ``min_length`` words and two periods that
    goes on no further to either side.  ``collapsed`` is the text with only the first
    period of each run, its words joined by single spaces.  Words are parted by ASCII
    white space.  A null text has no words and collapses to an empty one; no other column is read.
    """
    if min_length < 2:
        raise ValueError("a run holds its phrase twice, so min_length is at least 2")

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        runs = text_runs(map(_words, texts), min_length)
        collapsed = [without_repeats(_words(text), found).decode() for text, found in zip(texts, runs)]
        return pd.DataFrame({"runs": [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs], "collapsed": collapsed})

    return docs.select(F.col(id_col), search("text").alias("found")).select(id_col, "found.*")


def longest_runs(docs: DataFrame) -> DataFrame:
    """The longest run of each document, and digests of all its runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
