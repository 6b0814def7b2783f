"""Collocations against a plain count of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from ordermill.llm import phrases


def plain(rows, top, least):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    f, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = [p for p, a in f.items() if len(p) > 2 and a >= least]
    inside = {(p[0], *p[i:j]) for p in candidates for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and f[(p[0], *p[i:j])] == f[p]}
    out = []
    for lang in n:
        scored = []
        for p in (p for p in candidates if p[0] == lang and p not in inside):
            cuts = [(f[p[:k]], f[(lang, *p[k:])]) for k in range(2, len(p))]
            scores = [1000 * f[p] * n[lang] // (left * right) for left, right in cuts]
            scored.append((-min(scores), -f[p], " ".join(p[1:]), *cuts[scores.index(min(scores))]))
        out += [(lang, i + 1, text, -a, left, right, n[lang], -score) for i, (score, a, text, left, right) in enumerate(sorted(scored)[:top])]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "über", "new", "york", "san", "josé", "to be", "x" * 300, *(f"w{i}" for i in range(40))]
    weights = [1 / (i + 1) for i in range(len(words))]
    joins = [" ", "  ", "\t", ", ", "\n", " new york city ", " as a matter of fact "]
    made = []
    for lang in ("en", "de", None, "und"):
        for _ in range(60):
            made.append(("".join(w + rng.choice(joins) for w in rng.choices(words, weights, k=rng.randrange(120))), lang))
    return [*made, made[0], made[0], (None, "en"), ("", "fr"), ("?! \n", "fr"), (" ".join(rng.choices(words, weights, k=60_000)), "en")]


@pytest.mark.parametrize("top, least", [(20, 10), (2000, 25)])
def test_collocations(spark, rows, top, least):
    docs = spark.createDataFrame([(text, lang, "clash", 1) for text, lang in rows], "text string, lang string, phrase string, w1 int")
    assert sorted(map(tuple, phrases.collocations(docs, top, least).collect())) == sorted(plain(rows, top, least))


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_workers_get_few_documents_at_a_time(spark, monkeypatch):
    batches, staged = [], phrases.staging.staged

    def watched(df, name):
        batches.append(int(spark.conf.get(phrases.ARROW_ROWS)))
        return staged(df, name)

    monkeypatch.setattr(phrases.staging, "staged", watched)
    before = spark.conf.get(phrases.ARROW_ROWS)
    phrases.collocations(spark.createDataFrame([("a b",)] * 3, "text string").selectExpr("text", "'en' AS lang"), least=2)
    assert batches and max(batches) <= 1000
    assert spark.conf.get(phrases.ARROW_ROWS) == before
