"""Exact copies of texts, through an extendible-hash index kept in shared files.

Building: equal texts are merged byte for byte, map-side first, so a text that a third of all
rows repeat costs one entry per task. Each distinct text leaves an entry under its 64-bit hash.
A directory of hash prefixes gives entries their bucket: while a bucket holds more entries than
it may, the directory doubles and the overfull bucket splits, and the others keep their shorter
prefix. An owner task writes each range of buckets, chaining entries that share a hash.

Looking up joins documents with their entries on hash and digest; no text moves again.
Everything here is DataFrame work.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import staging

BUCKET_ENTRIES = 100_000


def _addressed(docs: DataFrame) -> DataFrame:
    """doc_id and text, null as empty, with the text's hash."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )


def _prefix(depth: int) -> F.Column:
    """The first ``depth`` bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """(slot, bucket, depth) for every directory slot in use, and the directory's depth.

    The directory starts at the size that full buckets would need and doubles until no bucket
    has over ``bucket_entries`` distinct hashes. ``bucket`` is the first slot that shares it.
    """
    keys = entries.select("hash").distinct()
    least = max(0, math.ceil(math.log2(max(1, keys.count()) / bucket_entries)))
    depth = least
    while True:
        slots = keys.groupBy(_prefix(depth).alias("slot")).agg(F.count("*").alias("n"))
        if depth == 63 or (slots.agg(F.max("n")).first()[0] or 0) <= bucket_entries:
            break
        depth += 1
    own = F.lit(depth)
    for shorter in range(depth - 1, least - 1, -1):
        near = Window.partitionBy(F.shiftrightunsigned("slot", depth - shorter))
        own = F.when(F.sum("n").over(near) <= bucket_entries, shorter).otherwise(own)
    free = F.lit(depth) - F.col("depth")
    bucket = F.expr(f"shiftleft(shiftrightunsigned(slot, {depth} - depth), {depth} - depth)")
    return slots.withColumn("depth", own).select("slot", bucket.alias("bucket"), "depth", free.alias("free_bits")), depth


def write_index(docs: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES) -> None:
    """Index every text of ``docs`` (doc_id, text) in Parquet files under ``path``.

    One entry per distinct text: bucket, hash, link (its place in the chain of texts that share
    the hash), text_sha256, n_bytes, keep_id (largest doc_id with the text), group_size.
    """
    merged = _addressed(docs).groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries, entries_path = staging.stage(
        merged.select("hash", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes"), "keep_id", "group_size"),
        "text-entries",
    )
    slots, depth = directory(entries, bucket_entries)
    chain = Window.partitionBy("bucket", "hash").orderBy("text_sha256", "n_bytes")
    (
        entries.withColumn("slot", _prefix(depth))
        .join(slots, "slot")
        .repartitionByRange("bucket", "hash")
        .withColumn("link", F.row_number().over(chain))
        .select("bucket", "hash", "link", "text_sha256", "n_bytes", "keep_id", "group_size")
        .write.parquet(path)
    )
    staging.drop(entries_path)


def look_up(docs: DataFrame, path: str) -> DataFrame:
    """What the index under ``path`` says of every row of ``docs``."""
    index = docs.sparkSession.read.parquet(path).select("hash", "text_sha256", "keep_id", "group_size")
    rows = _addressed(docs).select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; a null text is an empty one. The row with the largest
    doc_id stays. Rows that repeat both doc_id and text count one by one and share their
    verdict; a null doc_id stays only where no equal text has one. Other columns are ignored.
    """
    path = staging.new_folder(docs.sparkSession, "text-index")
    write_index(docs, path, bucket_entries)
    return look_up(docs, path)
