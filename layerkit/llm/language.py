"""Language of web pages from several kinds of evidence.

The text of a page, the language its markup declares and the suffix of its
address each say how likely each language is; the page's host says what to
expect beforehand.  Host expectations come from grouped sums over all pages
and lean on those of the suffix, which lean on those of the whole crawl, so a
host with few pages is not trusted far.  Bayes' rule joins them.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.common import durable, given, set_apart
from layerkit.operators.broadcast import bounded_broadcast

#: Pages' worth of trust in the wider group's expectations.
PRIOR_PAGES = 5.0
#: Letter groups of a text that count as independent evidence: neighbours overlap, so more add nothing.
EVIDENCE_GRAMS = 30
#: Language shares broadcast without question: rows times languages.
MAX_BROADCAST_SHARES = 4_000_000
# What is left open runs to the end of the page; this also keeps the search linear.
_HIDDEN = re.compile(r"<(script|style|nav|noscript|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.S | re.I)
_TAG = re.compile(r"<[a-z/!?][^>]*(?:>|\Z)", re.I)
_WORD = re.compile(r"[^\W\d_]+")


def page_text(markup: str | None) -> str:
    """Visible text of a page, without navigation."""
    return entities.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", markup or "")))


def _grams(text: str) -> Counter:
    found: Counter = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        padded = f" {word} "
        for i in range(len(padded) - 2):
            found[padded[i : i + 3]] += n
    return found


def language_profiles(docs: DataFrame, lang_col: str = "lang", max_texts: int = 20_000) -> dict[str, dict[str, float]]:
    """Log-probability of letter trigrams in each language, from at most ``max_texts`` labelled texts chosen by hash.

    A profile keeps every trigram of these texts, which also bound its size.  Its
    entry ``""`` is for trigrams that the language lacks.
    """
    sample = docs.where(F.col(lang_col).isNotNull() & F.col("text").isNotNull()).select("doc_id", F.col(lang_col).alias("lang"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts).select("doc_id")
    labelled = docs.select("doc_id", F.col(lang_col).alias("lang"), "text").join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams: Counter = Counter()
                for text in texts:
                    grams.update(_grams(text))
                yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    counts = labelled.select("lang", "text").mapInPandas(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toPandas().sort_values(["lang", "gram"])
    # Half an occurrence is added for every trigram of any language, and for one never seen.
    added = 0.5 * (found["gram"].nunique() + 1)
    profiles: dict[str, dict[str, float]] = {}
    for lang, rows in found.groupby("lang"):
        total = rows["n"].sum() + added
        logs = np.log((rows["n"].to_numpy() + 0.5) / total)
        profiles[lang] = dict(zip(rows["gram"], logs.tolist())) | {"": float(np.log(0.5 / total))}
    return profiles


def _text_evidence(pages: DataFrame, profiles: dict[str, dict[str, float]]) -> DataFrame:
    """``pages`` with ``text_likelihood``: one value per language, 1 for the likeliest."""
    shared = pages.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("array<double>")
    def likelihood(markup: pd.Series) -> pd.Series:
        tables, out = list(shared.value.values()), []
        for page in markup:
            grams = _grams(page_text(page))
            n = sum(grams.values())
            logs = np.array([sum(k * t.get(g, t[""]) for g, k in grams.items()) for t in tables])
            out.append(np.exp((logs - logs.max()) * min(1.0, EVIDENCE_GRAMS / n)) if n else np.ones(len(tables)))
        return pd.Series(out)

    return pages.withColumn("text_likelihood", likelihood("own_html"))


def _normalised(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return F.transform(values, lambda v: v / total)


def _sums(pages: DataFrame, by: list[str], name: str, n: int) -> DataFrame:
    """Sum of the pages' language shares in each group."""
    return pages.groupBy(*by).agg(F.array(*[F.sum(F.col("share")[i]) for i in range(n)]).alias(name))


def _leaning(sums: Column, wider: Column, less: Column | None = None) -> Column:
    """Expected shares of a group, without the page itself if given, leaning on the wider group's."""
    own = F.zip_with(sums, less, lambda a, b: F.greatest(a - b, F.lit(0.0))) if less is not None else sums
    return _normalised(F.zip_with(own, wider, lambda a, b: a + PRIOR_PAGES * b))


def identify_languages(pages: DataFrame, profiles: dict[str, dict[str, float]]) -> DataFrame:
    """``pages`` (url, html) with ``host``, ``declared``, ``lang`` and ``probability``.

    A page without text, declaration or address is judged by what is left, at
    worst by the crawl as a whole; ties go to the first language by name.  Columns
    of these names in ``pages`` are replaced.
    """
    langs = list(profiles)
    pages = pages.drop("host", "declared", "lang", "probability")
    columns, pages = pages.columns, set_apart(pages)
    host = F.lower(F.regexp_extract("own_url", r"^[A-Za-z][\w+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.coalesce(F.regexp_replace(host, r"^(www|m)\.", ""), F.lit(""))
    declared = F.lower(F.regexp_extract("own_html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    evidence = _text_evidence(
        pages.withColumn("host", host).withColumn("declared", F.coalesce(declared, F.lit("")))
        .withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)), profiles,
    )
    evidence = evidence.withColumn("share", _normalised(F.col("text_likelihood")))
    shares = durable(evidence.select("host", "suffix", "declared", "share"))

    # How often pages in each language carry each declaration, from the texts' shares.
    n = len(langs)
    crawl = _sums(shares, [], "crawl", n).select(_normalised(F.transform("crawl", lambda v: F.coalesce(v, F.lit(0.0)) + 1.0)).alias("crawl"))
    crawl_shares = F.array(*[F.lit(v) for v in crawl.first()[0]])
    by_suffix = _sums(shares, ["suffix"], "sums", n).select(F.col("suffix").alias("known_suffix"), _leaning(F.col("sums"), crawl_shares).alias("suffix_shares"))
    by_host = _sums(shares, ["host"], "host_sums", n).withColumnRenamed("host", "known_host")
    by_declared = _sums(shares, ["declared"], "sums", n).select(
        F.col("declared").alias("known_declared"),
        # P(declared | language) up to a factor: P(language | declared) / P(language).
        F.zip_with(_leaning(F.col("sums"), crawl_shares), crawl_shares, lambda a, b: a / b).alias("declared_likelihood"),
    )
    most = MAX_BROADCAST_SHARES // max(n, 1)
    joined = (
        evidence.join(bounded_broadcast(by_declared, max_rows=most), F.col("declared") == F.col("known_declared"))
        .join(bounded_broadcast(by_suffix, max_rows=most), F.col("suffix") == F.col("known_suffix"))
        .join(bounded_broadcast(by_host, max_rows=most), F.col("host") == F.col("known_host"))
    )
    prior = _leaning(F.col("host_sums"), F.col("suffix_shares"), F.col("share"))
    fused = F.zip_with(F.zip_with(prior, "declared_likelihood", lambda a, b: a * b), "text_likelihood", lambda a, b: a * b)
    best = F.array_max("posterior")
    return (
        joined.withColumn("posterior", _normalised(fused))
        .withColumn("lang", F.element_at(F.array(*map(F.lit, langs)), F.array_position("posterior", best).cast("int")))
        .withColumn("probability", best)
        .select(*given(columns), "host", "declared", "lang", "probability")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, by profiles learned from the labelled documents."""
    docs, pages = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "pages"))
    return identify_languages(pages, language_profiles(docs)).select("page_id", "host", "declared", "lang", "probability")
