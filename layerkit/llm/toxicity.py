"""Score texts for toxicity after restoring disguised words.

Writers hide words by swapping letters for look-alikes (``1d10t``), drawing
them out (``idiooot``) or spacing them (``i.d.i.o.t``).  Each such token is
read as the output of a noisy channel: a lattice of what every character may
stand for, through which the Viterbi path under a character language model of
the whole corpus gives the likeliest original.  Restored texts are scored by a
logistic model over words and word beginnings, fitted on labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.broadcast import bounded_broadcast

#: Letters of the language model; others pass through the lattice unscored.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: What a character other than a letter may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Costs (in nats): a swapped letter, a look-alike that stands for none, a dropped separator, each letter too many.
SWAP, PART, DROP, REPEAT = 1.0, 10.0, 1.0, 0.5
_WORD = re.compile(r"[^\W\d_]+")
# Possessive repeats keep the search linear on long runs of signs.
_DISGUISED = re.compile(r"[^\W\d_][^\w\s'’]*+[\d@$!|+(€£_.*\-]*+(?<=[\d@$!|+(€£_.*\-])[^\W\d_]|^[\d@$!|+(€£]+[^\W\d_]|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\w)[^\W_]([\s.*_\-]{1,2})(?:[^\W_]\1){2,}[^\W_](?!\w)")
#: Tokens remembered by one task.
MEMORY = 500_000


class CharacterModel:
    """Log-probabilities of a letter after the two before it (a space marks word ends)."""

    def __init__(self, trigrams: dict[str, int]) -> None:
        pairs: Counter = Counter()
        for gram, n in trigrams.items():
            pairs[gram[:2]] += n
        size = len(LETTERS) + 1
        self._log = {g: math.log((n + 0.01) / (pairs[g[:2]] + 0.01 * size)) for g, n in trigrams.items()}
        self._unseen = {p: math.log(0.01 / (n + 0.01 * size)) for p, n in pairs.items()}
        self._new = math.log(1 / size)

    def cost(self, gram: str) -> float:
        found = self._log.get(gram)
        return -(self._unseen.get(gram[:2], self._new) if found is None else found)


def restore(token: str, model: CharacterModel) -> str:
    """The likeliest plain text behind a lower-case token: the cheapest path through its lattice."""
    best: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        char, n = run[1], len(run[0])
        if char.isalpha():
            edges = [(char * n, 0.0)] if n < 3 else [(char * k, REPEAT * (n - k)) for k in (1, 2)]
        else:
            letters = LOOK_ALIKES.get(char, "")
            edges = [(" ", PART if letters else 0.0), ("", PART if letters else DROP)]
            edges += [(c * min(n, 2), SWAP * min(n, 2)) for c in letters]
        reached: dict[str, tuple[float, tuple]] = {}
        for state, (cost, path) in best.items():
            for out, extra in edges:
                total, last = cost + extra, state
                for c in out:
                    if c != " " or last[1] != " ":
                        total, last = total + model.cost(last + c), last[1] + c
                if last not in reached or total < reached[last][0]:
                    reached[last] = (total, (path, out))
        best = reached
    ends = {state: cost + (model.cost(state + " ") if state[1] != " " else 0) for state, (cost, _) in best.items()}
    path, text = best[min(ends, key=lambda state: (ends[state], state))][1], []
    while path:
        path, out = path
        text.append(out)
    return "".join(reversed(text))


def plain_text(text: str, model: CharacterModel) -> str:
    """Lower-case text with disguised tokens restored."""
    text = _SPACED.sub(lambda m: re.sub(r"[\s.*_\-]", "", m[0]), text.lower())
    return " ".join(restore(t, model) if _DISGUISED.search(t) else t for t in text.split())


def word_features(word: str) -> list[str]:
    """A word and its beginnings of 4 to 8 letters."""
    return [word + "$", *[word[:k] for k in range(4, min(9, len(word)))]]


class ToxicityModel:
    """Logistic model over the presence of word features in the restored text."""

    def __init__(self, characters: CharacterModel, weights: dict[str, float], bias: float) -> None:
        self.characters, self.weights, self.bias = characters, weights, bias
        self._tokens: dict[str, tuple[str, ...]] = {}

    def _features(self, token: str) -> tuple[str, ...]:
        plain = restore(token, self.characters) if _DISGUISED.search(token) else token
        return tuple({f for w in _WORD.findall(plain) for f in word_features(w) if f in self.weights})

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        tokens = set(text.split())
        if sum(len(t) == 1 or len(t.strip(".*_-")) == 1 for t in tokens) > 2 or any(t.count(".") > 2 or t.count("-") > 2 for t in tokens):
            tokens |= {re.sub(r"[\s.*_\-]", "", m[0]) for m in _SPACED.finditer(text)}
        found: set[str] = set()
        for token in tokens:
            features = self._tokens.get(token)
            if features is None:
                features = self._features(token)
                if len(token) <= 64:
                    if len(self._tokens) >= MEMORY:
                        self._tokens.clear()
                    self._tokens[token] = features
            if features:
                found.update(features)
        return 1 / (1 + math.exp(-self.bias - sum(self.weights[f] for f in sorted(found))))


def character_model(docs: DataFrame) -> CharacterModel:
    """Letter trigram counts of all plain words of ``docs``; at most one row per trigram of ``LETTERS`` reaches the driver."""
    known = set(LETTERS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, grams = Counter(), Counter()
            for text in batch["text"]:
                words.update((text or "").lower().split())
            for word, n in words.items():
                word = word.strip(".,;:!?\"'()")
                if word and known.issuperset(word):
                    padded = f"  {word} "
                    for i in range(len(padded) - 2):
                        grams[padded[i : i + 3]] += n
            yield pd.DataFrame({"gram": list(grams), "n": list(grams.values())}).astype({"gram": "object", "n": "int64"})

    counts = docs.select("text").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return CharacterModel({r.gram: r.n for r in counts.collect()})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 6000, n_features: int = 1000) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, toxic); the character model covers all of ``docs``.

    At most ``max_texts`` labelled texts, chosen by hash, train the classifier, which
    weighs the ``n_features`` word features that tell toxic texts best and ignores the others.
    Labels that are null or without a document are left out.
    """
    characters = character_model(docs)
    sample = (
        labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    )
    rows = docs.select("doc_id", "text").join(bounded_broadcast(sample, max_texts), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    toxic = np.array([r.toxic == 1 for r in rows], dtype=bool)
    if not toxic.any() or toxic.all():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(characters, {}, math.log(share / (1 - share)))

    def features(text: str | None) -> set[str]:
        return {f for w in set(_WORD.findall(plain_text(text or "", characters))) for f in word_features(w)}

    in_toxic = Counter(f for r, bad in zip(rows, toxic) if bad for f in features(r.text))
    in_clean: Counter = Counter()
    places: dict[str, list[int]] = defaultdict(list)
    frequent = {f for f, n in in_toxic.items() if n >= 4}
    for i, r in enumerate(rows):
        for f in features(r.text) & frequent:
            places[f].append(i)
            in_clean[f] += not toxic[i]
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())

    def evidence(f: str) -> float:
        """Log-likelihood ratio of the feature's share in toxic and clean texts."""
        a, b, n = in_toxic[f], in_clean[f], n_toxic + n_clean
        cells = ((a, n_toxic, a + b), (b, n_clean, a + b), (n_toxic - a, n_toxic, n - a - b), (n_clean - b, n_clean, n - a - b))
        ratio = sum(o * math.log(o * n / (side * seen)) for o, side, seen in cells if o)
        return ratio if a * n_clean > b * n_toxic else -ratio

    chosen = sorted(frequent, key=lambda f: (-evidence(f), f))[:n_features]
    x = np.zeros((len(rows), len(chosen) + 1), np.float32)
    x[:, -1] = 1
    for j, f in enumerate(chosen):
        x[places[f], j] = 1
    weights = _logistic(x, toxic.astype(np.float32))
    return ToxicityModel(characters, dict(zip(chosen, weights[:-1].tolist())), float(weights[-1]))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 3e-4, steps: int = 400) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression (Adam); the last column of ``x`` is the intercept."""
    w, mean, spread = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + penalty * np.r_[w[:-1], 0].astype(np.float32)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w = w - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; null and empty texts get the score of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score("text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out fifth's labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
