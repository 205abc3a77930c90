"""Exact token counts of texts and of all their prefixes.

With byte-pair merges, the tokens of a text without its last token are the
tokens of what is left.  So one pass finds, for every prefix, its last token
(the one vocabulary piece that may follow the last token of the shorter
prefix) and stores its count: one more than that of the shorter prefix.  Any
question about a cut text is then a lookup.  Pieces never run from one word
into the next, so each distinct word is worked out once and the counts of a
text add up.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
#: A word with the spaces before it; the model writes a space before every text.
_WORDS = re.compile(f"{_SPACE}+[^{_SPACE}]*")
#: Prefixes of words kept in the table of one Python worker, and the longest word that enters it.
MEMORY_PREFIXES, MEMORY_CHARS = 1_000_000, 64


class PrefixCounter:
    """Token counts of every prefix, equal to those of the library for the same model."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("needs a byte-pair model that leaves the text as it is")
        proto.normalizer_spec.add_dummy_prefix = False
        self._library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("needs a model whose pieces end with their word")
        whole = self._library.encode(list(pieces), num_threads=1)
        self._pieces = {p: i for (p, i), ids in zip(pieces.items(), whole) if ids == [i]}
        self._names = {i: p for p, i in self._pieces.items()}
        if max(self._names) >= 65534:
            raise ValueError("needs a vocabulary of fewer than 65534 pieces")
        lengths: dict[str, set[int]] = {}
        for piece in self._pieces:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        #: Lengths of the pieces that end with the same two characters, longest first.
        self._lengths = {end: tuple(sorted(some, reverse=True)) for end, some in lengths.items()}
        self._may_follow: dict[tuple[int, int], bool] = {}
        self._known: dict[str, int] = {"": 0}

    def _fits(self, last: int, piece: int) -> bool:
        """Whether the two tokens stay apart when their texts meet."""
        if last < 0 or piece < 0:
            return True
        known = self._may_follow.get((last, piece))
        if known is None:
            known = self._library.encode(self._names[last] + self._names[piece]) == [last, piece]
            self._may_follow[last, piece] = known
        return known

    def _state(self, prefix: str) -> int:
        """Count of a short prefix and, in the low 16 bits, its last token plus one (0 for raw bytes).

        Found from the shorter prefix that the last token follows, which
        many words share; all states met on the way stay in the table.
        """
        state = self._known.get(prefix)
        if state is not None:
            return state
        size = len(prefix)
        for length in self._lengths.get(prefix[-2:], (1,)):
            piece = self._pieces.get(prefix[size - length :]) if length <= size else None
            if piece is not None:
                state = self._state(prefix[: size - length])
                last = (state & 65535) - 1
                if self._may_follow.get((last, piece)) or self._fits(last, piece):
                    state = (state | 65535) + 2 + piece
                    break
        else:  # a character outside the vocabulary is written as its bytes
            state = (self._state(prefix[:-1]) & ~65535) + (_n_bytes(prefix[-1]) << 16)
        self._known[prefix] = state
        return state

    def word_prefixes(self, word: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... characters of a word of any length."""
        counts, last = [0], [-1]
        for end in range(1, len(word) + 1):
            for length in self._lengths.get(word[max(0, end - 2) : end], (1,)):
                piece = self._pieces.get(word[end - length : end]) if length <= end else None
                if piece is not None and self._fits(last[end - length], piece):
                    counts.append(counts[end - length] + 1)
                    last.append(piece)
                    break
            else:
                counts.append(counts[-1] + _n_bytes(word[end - 1]))
                last.append(-1)
        return counts

    def total(self, text: str) -> int:
        """Tokens of the whole text."""
        known, n = self._known, 0
        for word in _words(text):
            state = known.get(word)
            if state is not None:
                n += state >> 16
            elif len(word) <= MEMORY_CHARS:
                if len(known) > MEMORY_PREFIXES:
                    known.clear()
                    known[""] = 0
                n += self._state(word) >> 16
            else:
                n += self.word_prefixes(word)[-1]
        return n

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of the first 0, 1, 2, ... characters of the text."""
        counts = [np.zeros(1, np.int64)]
        for word in _words(text):
            counts.append(np.array(self.word_prefixes(word)[1:]) + counts[-1][-1])
        # The space written before the text belongs to its first character.
        return np.concatenate([counts[0], *counts[1:]])[np.r_[0, 2 : len(text) + 2]] if text else counts[0]


def _n_bytes(char: str) -> int:
    return len(char.encode("utf-8", "replace"))


def _words(text: str) -> list[str]:
    return _WORDS.findall(_SPACE + text.replace(" ", _SPACE)) if text else []


def count_tokens(docs: DataFrame, model: bytes, keep_prefixes: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, the exact tokens of the whole text (0 for null or empty).

    With ``keep_prefixes``, ``prefix_tokens[i]`` holds the tokens of the first
    ``i`` characters, for :func:`tokens_of_prefix` and :func:`longest_prefix`.
    Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("n_tokens", "prefix_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "array<int>" if keep_prefixes else "long"

    @F.pandas_udf(kind)
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(shared.value)
        work = counter.prefixes if keep_prefixes else counter.total
        return pd.Series([work(t or "") for t in texts], dtype=object if keep_prefixes else "int64")

    if keep_prefixes:
        counted = docs.withColumn("prefix_tokens", count("text"))
        return counted.withColumn("n_tokens", F.element_at("prefix_tokens", -1).cast("long"))
    return docs.withColumn("n_tokens", count("text"))


_counters: dict[int, PrefixCounter] = {}


def _counter(model: bytes) -> PrefixCounter:
    """One counter per model and Python worker, so that batches share what is known of words."""
    key = hash(model)
    if key not in _counters:
        _counters[key] = PrefixCounter(model)
    return _counters[key]


def tokens_of_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters."""
    n_chars = F.lit(n_chars) if isinstance(n_chars, int) else n_chars
    return F.get(prefix_tokens, F.least(n_chars, F.size(prefix_tokens) - 1))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit.

    ``tokenizers`` is the folder with the model, by default the one that the
    environment names in ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, model).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
