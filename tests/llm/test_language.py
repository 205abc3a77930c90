import math
import random
from collections import Counter

import pytest

from layerkit.llm.language import identify_languages, language_profiles, page_text

WORDS = {
    "de": "der die und nicht straße wasser haus zwischen schön arbeit".split(),
    "en": "the and water house between beautiful work street thing would".split(),
    "fr": "les des maison eau entre belle travail rue chose voudrait".split(),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=40)), lang) for i, lang in enumerate(["de", "en", "fr"] * 40)]
    return language_profiles(spark.createDataFrame([*rows, (None, None, None), (1, "x", None)], "doc_id long, text string, lang string"))


def page(lang, words, declared=""):
    return f"<!DOCTYPE html><html {declared}><head><script>the and the</script></head><body><p>{' '.join(words)}</p></body></html>"


def test_evidence_is_joined(spark, profiles):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        lang = ["de", "en", "fr"][i % 3]
        declared = f'lang="{lang}"' if rng.random() < 0.9 else 'lang="en"'
        rows.append((i, f"https://www.{lang}{i % 4}.example/{i}", page(lang, rng.choices(WORDS[lang], k=rng.choice([1, 30])), declared), lang))
    # Without words of its own a page follows its host and declaration.
    rows += [(1000, "https://de0.example/x", page("de", []), "de"), (1001, "https://new.example/", page("fr", [], 'lang="fr-CA"'), "fr")]
    odd = [(2000, None, None, None), (2001, "", "", None), (2002, "not an address", "<p>the water between", "en"), (2003, "https://a.b/", "<p>" + "les maison " * 50_000, "fr")]
    got = {r.page_id: r for r in identify_languages(spark.createDataFrame(rows + odd + rows[:2], "page_id long, url string, html string, lang string"), profiles).collect()}
    truth = {i: lang for i, _, _, lang in rows + odd if lang}
    assert len(got) == len(rows + odd)
    assert sum(got[i].lang == lang for i, lang in truth.items()) >= 0.98 * len(truth)
    assert got[1000].lang == "de" and got[1001].lang == "fr" and got[0].host == "de0.example"
    assert all(0 < r.probability <= 1 for r in got.values())


def normalised(values):
    return [v / sum(values) for v in values]


def by_bayes_rule(pages, profiles):
    """Probability of every language for (host, suffix, declared, words) pages, one page at a time."""
    shares, likelihoods = [], []
    for _, _, _, words in pages:
        grams = [f" {w} "[i : i + 3] for w in words for i in range(len(w))]
        logs = [sum(p.get(g, p[""]) for g in grams) * min(1, 30 / max(len(grams), 1)) for p in profiles.values()]
        likelihoods.append([math.exp(v - max(logs)) for v in logs])
        shares.append(normalised(likelihoods[-1]))
    langs = range(len(profiles))
    crawl = normalised([1 + sum(s[k] for s in shares) for k in langs])

    def expected(members, wider):
        return normalised([sum(shares[j][k] for j in members) + 5 * wider[k] for k in langs])

    out = []
    for i, (host, suffix, declared, _) in enumerate(pages):
        like = [[j for j, p in enumerate(pages) if p[column] == pages[i][column]] for column in range(3)]
        prior = expected([j for j in like[0] if j != i], expected(like[1], crawl))
        given_markup = expected(like[2], crawl)
        out.append(normalised([prior[k] * given_markup[k] / crawl[k] * likelihoods[i][k] for k in langs]))
    return out


def test_fusion_equals_bayes_rule_page_by_page(spark, profiles):
    pages = [
        ("a.de", "de", "de", ["wasser", "und"]), ("a.de", "de", "de", ["haus"]), ("a.de", "de", "", ["the"]), ("b.de", "de", "en", []),
        ("c.fr", "fr", "", ["eau", "maison"]), ("c.fr", "fr", "fr", ["rue"] * 20), ("d.com", "com", "en", ["water", "xyz"]), ("", "", "", []),
    ]
    rows = [
        (i, f"https://{host}/{i}" if host else None, f'<html lang="{declared}"><p>{" ".join(words)}</p>')
        for i, (host, _, declared, words) in enumerate(pages)
    ]
    got = {r.page_id: r for r in identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), profiles).collect()}
    for i, expected in enumerate(by_bayes_rule(pages, profiles)):
        assert got[i].probability == pytest.approx(max(expected)), pages[i]
        assert got[i].lang == list(profiles)[expected.index(max(expected))], pages[i]


def test_profile_holds_every_letter_group(spark):
    # Made-up text over many signs: far more letter groups than an alphabet gives.
    rng = random.Random(3)
    signs = [chr(0x4E00 + i) for i in range(3000)]
    texts = [" ".join("".join(rng.choices(signs, k=8)) for _ in range(100)) for _ in range(40)]
    profile = language_profiles(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'zh' AS lang"))["zh"]
    grams = Counter(f" {w} "[i : i + 3] for t in texts for w in t.split() for i in range(len(w)))
    assert len(grams) > 20_000 and profile.keys() == grams.keys() | {""}
    total = sum(grams.values()) + 0.5 * (len(grams) + 1)
    assert all(profile[g] == pytest.approx(math.log((n + 0.5) / total)) for g, n in grams.items())


def test_visible_text_of_broken_markup():
    assert page_text("<p>1 < 2</p><nav>menu</nav><!-- no -->end").split() == ["1", "<", "2", "end"]
    assert page_text("seen<script>var x = '<p>'").split() == ["seen"]
    assert page_text("<nav>" * 200_000 + "<" * 200_000).split() == []
    assert page_text(None) == ""


def test_empty_table(spark, profiles):
    assert identify_languages(spark.createDataFrame([], "page_id long, url string, html string"), profiles).collect() == []
