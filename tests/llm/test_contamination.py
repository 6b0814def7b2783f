"""Benchmark passages in documents against a plain search, on words made up for the test."""

import hashlib
import random
import re

from ordermill.llm import decontamination


def plain(docs, items, window=10):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item or "")
    rows = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if names := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(rows, key=str)


def test_equals_a_plain_search(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(["Ab", "b", "c9", "\u00e9t\u00e9", "\u00c9", "x-y", "d"]) for _ in range(n))
    items = [(f"i{n}", text(draw.choice([0, 4, 8, 12, 30]))) for n in range(30)] + [(None, text(11)), ("i3", text(14)), ("none", None), ("dots", "...")]
    docs = [(n, text(draw.choice([0, 3, 50]))) for n in range(40)]
    docs += [(100 + n, f"{text(20)}, {items[n][1]}! {text(9)} {items[n + 1][1]}") for n in range(30)]
    docs += [(200, None), (201, ""), (202, "z " * 60_000 + items[5][1] + " z" * 60_000), (7, items[4][1]), (None, items[9][1]), docs[50]]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, items string, window int")
    benchmark = spark.createDataFrame([(*i, "clash") for i in items], "item_id string, text string, hash string")
    got = sorted((tuple(r) for r in decontamination.contamination(table, benchmark).collect()), key=str)
    assert got == plain(docs, items)
    assert any(r[-1] for r in got) and not all(r[-1] for r in got)
    assert decontamination.contamination(table.limit(0), benchmark).count() == 0


def test_a_phrase_common_to_documents_and_items_is_no_passage(spark):
    common = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(n, f"doc{n} {common} text{n}") for n in range(300)], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{n}", f"item{n} {common} task{n}") for n in range(300)], "item_id string, text string")
    assert decontamination.contamination(docs, items).where("contaminated OR n_hit > 0 OR n_items > 0").count() == 0
