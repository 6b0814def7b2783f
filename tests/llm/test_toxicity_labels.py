"""How well the toxicity model recognises labelled texts it was not trained on, as they are and
with a letter inserted into each insult."""

import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import toxicity


@pytest.fixture(scope="module")
def judged(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = toxicity.learn(docs, labels)
    kept = docs.where(toxicity.held_out()).join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    return model, [(r.doc_id, r.text, r.toxic) for r in kept.select("doc_id", "text", "toxic").collect()]


def caught(spark, model, rows):
    scores = toxicity.toxicity(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), model)
    return sum(r.predicted for r in scores.collect())


def test_held_out_labels(spark, judged):
    model, rows = judged
    toxic, others = [r for r in rows if r[2]], [r for r in rows if not r[2]]
    assert caught(spark, model, toxic) >= 0.88 * len(toxic)
    assert caught(spark, model, others) < 0.025 * len(others)


def test_a_letter_inserted_into_each_insult(spark, judged):
    model, rows = judged
    insults, rng = {mark[1:] for mark in model.landmarks}, random.Random(1)

    def disguised(word):
        at = rng.randrange(1, max(2, len(word)))
        return word[:at] + rng.choice("abcdefghijklmnopqrstuvwxyz") + word[at:] if word.lower().strip(".,!?") in insults else word

    plain = [r for r in rows if r[2]]
    altered = [(i, " ".join(map(disguised, text.split(" ")))) for i, text, _ in plain]
    changed = [(a, b) for a, b in zip(plain, altered, strict=True) if a[1] != b[1]]
    assert len(changed) > 50
    assert caught(spark, model, [b for _, b in changed]) >= 0.85 * caught(spark, model, [a for a, _ in changed])
