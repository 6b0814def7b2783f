"""Remove passages that appeared before, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document
with a smaller doc_id, or earlier in the same one. Sorting the suffixes of all texts would find
these strings, but moves several times the texts' size. So only some places are compared:

1. Marks. Of all strings of half the length, each window of ``length`` bytes marks the one with
   the least hash. Equal windows have equal marks, so what repeats is found at marks; there is
   one in about 25 bytes. A mark has a context, the bytes of all windows that could hold it.
2. Marks with a context seen before: all their windows repeat. A batch of texts settles its own
   repeats, so a text copied without end sends one row per batch into the shuffle.
3. Marks seen before in other contexts only: a passage begins or ends near. Their windows are
   compared one by one, and only theirs.
4. Each document gets its repeated stretches back and drops them.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm.rolling import gram_hashes, sliding_minima, stretch_hashes

LENGTH = 100


def marks(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, hash, hash of the context) of every mark in ``data``."""
    size = length // 2
    window = length - size + 1
    hashes = gram_hashes(data, size)
    if len(data) < length:
        return np.zeros(0, np.int64), hashes[:0], hashes[:0]
    least = sliding_minima(hashes, window)
    # The greatest of the minima of all windows that hold a place is its own hash if it is one.
    padded = np.concatenate((np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)))
    places = np.flatnonzero(~sliding_minima(~padded, window) == hashes)
    low, high = np.maximum(0, places - (length - size)), np.minimum(len(data), places + length)
    context = stretch_hashes(data, low, high) ^ ((places - low) * 1009 + (high - places)).astype(np.uint64)
    return places, hashes[places], context


def _marked(texts: DataFrame, length: int) -> DataFrame:
    """(mark, context, doc_id, place, again): ``again`` if its batch has the context earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["mark", "context", "doc_id", "place", "again"]
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                found = []
                for doc_id, text in zip(*batch.slice(low, 2000).columns, strict=True):
                    places, hashes, contexts = marks((text.as_py() or "").encode(), length)
                    found.append((hashes, contexts, np.full(len(places), doc_id.as_py()), places))
                mark, context, doc_id, place = (np.concatenate(column) for column in zip(*found, strict=True))
                order = np.lexsort((place, doc_id, context, mark))
                mark, context, doc_id, place = mark[order], context[order], doc_id[order].astype(np.int64), place[order].astype(np.int32)
                again = np.concatenate(([False], (mark[1:] == mark[:-1]) & (context[1:] == context[:-1])))[: len(mark)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (mark.view(np.int64), context.view(np.int64), doc_id, place, again)], names)

    return texts.mapInArrow(run, "mark long, context long, doc_id long, place int, again boolean")


def _open_windows(texts: DataFrame, length: int) -> DataFrame:
    """(window, doc_id, place) of every window that holds one of the marks in ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.arange(length - length // 2 + 1)
        for batch in batches:
            for doc_id, text, places in zip(*batch.columns, strict=True):
                data = text.as_py().encode()
                starts = np.unique(np.array(places.as_py(), np.int64)[:, None] - reach)
                starts = starts[(starts >= 0) & (starts <= len(data) - length)]
                hashes = stretch_hashes(data, starts, starts + length).view(np.int64)
                columns = [pa.array(hashes), pa.array(np.full(len(starts), doc_id.as_py(), np.int64)), pa.array(starts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "place"])

    return texts.mapInArrow(run, "window long, doc_id long, place int")


def repeated_stretches(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, settled, windows): per document the marks all of whose windows repeat, and the
    starts of other windows that do."""
    alike, same = Window.partitionBy("mark"), Window.partitionBy("mark", "context")
    here = F.struct("doc_id", "place")
    # What a batch has settled needs no company; a key of its own spreads it.
    keyed = _marked(texts, length).withColumn("mark", F.when(F.col("again"), F.xxhash64("doc_id", "place")).otherwise(F.col("mark")))
    judged = (
        keyed.withColumn("first", F.min(here).over(same))
        .withColumn("other", F.min("context").over(alike) != F.max("context").over(alike))
        .withColumn("settled", F.col("again") | (F.col("first") != here))
        .where("settled or other")
        .select("doc_id", "place", "settled")
    )
    found = staging.staged(judged, "repeated-marks")
    open_places = found.where("not settled").groupBy("doc_id").agg(F.collect_list("place").alias("open"))
    windows = _open_windows(texts.join(open_places, "doc_id").select("doc_id", "text", "open"), length)
    again = windows.withColumn("first", F.min(here).over(Window.partitionBy("window"))).where(F.col("first") != here)
    every = found.where("settled").select("doc_id", "place", "settled").unionByName(again.select("doc_id", "place", F.lit(False).alias("settled")))
    return every.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("settled"), F.col("place"))).alias("settled"),
        F.collect_list(F.when(~F.col("settled"), F.col("place"))).alias("windows"),
    )


def _kept(data: bytes, settled: list[int], windows: list[int], length: int) -> tuple[bytes, int, int]:
    """(remaining bytes, bytes removed, stretches removed)."""
    edges = np.zeros(len(data) + 1, np.int64)
    marked, starts = np.array(settled, np.int64), np.array(windows, np.int64)
    low = np.concatenate((np.maximum(0, marked - (length - length // 2)), starts))
    high = np.concatenate((np.minimum(marked, len(data) - length) + length, starts + length))
    np.add.at(edges, low, 1)
    np.add.at(edges, high, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans (stretches
    removed), kept_sha256 and kept, the remaining bytes, which may cut a character in two.

    Null texts are empty. Matches never cross documents and are judged on the input. Rows without
    a doc_id come before all others, as one document, like rows that repeat a doc_id. Other
    columns are ignored.
    """
    least = F.lit(-(2**63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = staging.staged(repeated_stretches(texts, length), "repeated-stretches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text, *places in zip(*batch.slice(low, 500).columns, strict=True):
                    data = text.as_py().encode()
                    kept, removed, spans = _kept(data, *(p.as_py() or [] for p in places), length) if places[0].is_valid else (data, 0, 0)
                    rows.append((doc_id.as_py(), len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_pylist([dict(zip(out.names, row, strict=True)) for row in rows], out)

    out = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())]
    )
    result = texts.join(found, "doc_id", "left").select("doc_id", "text", "settled", "windows").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return result.withColumn("doc_id", F.when(F.col("doc_id") != least, F.col("doc_id")))
