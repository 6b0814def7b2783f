"""What Python workers hold while they read whole documents."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm import token_files, toxicity


def test_documents_reach_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    rows = spark.range(0, 5000, numPartitions=1).mapInArrow(sizes, "n long")
    handed = staging.staged_texts(rows, "batch-sizes").agg(F.max("n"), F.sum("n")).first()
    assert tuple(handed) == (staging.BATCH_DOCS, 5000)


def test_a_worker_remembers_strings_for_one_model_only():
    known = toxicity._remembered(toxicity.Model((), (), 0.1))
    assert toxicity._remembered(toxicity.Model((), (), 0.1)) is known
    assert toxicity._remembered(toxicity.Model((), (), 0.2)) is not known
    assert len(toxicity._KNOWN) == 1


def test_a_worker_encodes_each_word_once_over_all_its_tasks(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = pa.array(["Grüße an alle, alle!"])
    ids = token_files._encoder(tokenizer_json).ids(texts)
    monkeypatch.setattr(token_files.Encoder, "_learn", lambda self, pieces: pieces.missing)
    assert token_files._encoder(tokenizer_json).ids(texts) == ids
    assert len(token_files._ENCODERS) == 1
