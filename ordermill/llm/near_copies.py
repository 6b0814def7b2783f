"""Near copies by SimHash, found through a covering code.

Each document gets a 64-bit fingerprint: bit i is set if it is set in over half the hashes of
the document's word shingles. Documents whose fingerprints differ in few bits are near copies.

Finding such fingerprints: cut the 64 bits into ``max_bits // 2 + 1`` parts, so that two close
fingerprints differ in one bit at most in some part. In each part the anchors are the words of
a Hamming code, which has exactly one anchor within one bit of anything (covering radius 1).
A fingerprint is copied to every anchor within radius plus threshold (1 + 1 bits); whatever is
close to it has its own nearest anchor among those. So comparing, per anchor, the fingerprints
at home there with all that were copied there misses no pair. With two parts there are
2 x 2**26 anchors and at most 32 copies of 16 bytes, whatever the size of the text.

Only distinct fingerprints are compared, so exact copies cost one row, and one fingerprint has
a bounded number of others within reach; links never grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm.components import connected_components

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMN = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned fingerprint of one text: A-Z in lower case, words parted by ASCII white
    space, ``shingle`` words joined by a space, hashed with XXH64. A text of fewer words is one
    shingle; a text without words, empty or null, has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    digests = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, spans), repeat(seed)))
    cells = np.frombuffer(digests, np.uint8).reshape(-1, 8) + _COLUMN
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint as signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle, seed) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return picked.mapInArrow(run, "doc_id long, fingerprint long")


def _flips(size: int) -> np.ndarray:
    """Row s: what to flip in a word of ``size`` bits with syndrome s to reach each anchor
    within two bits; the nearest anchor comes first. Row 0: the word is an anchor itself."""
    bit = lambda i: 1 << (i - 1)
    pairs = [[bit(i) ^ bit(i ^ s) for i in range(1, size + 1) if i < i ^ s] for s in range(1, size + 1)]
    return np.array([[0] * (len(pairs[0]) + 1)] + [[bit(s), *p] for s, p in enumerate(pairs, 1)], np.int64)


def anchored(prints: DataFrame, max_bits: int) -> DataFrame:
    """(anchor, fingerprint, home) for each distinct fingerprint and each anchor it is copied
    to; ``home`` marks the nearest anchor of each part."""
    parts = max_bits // 2 + 1
    width = 64 // parts
    size = 2 ** ((width + 1).bit_length() - 1) - 1  # the longest Hamming code that fits
    if size < 3:
        raise ValueError("max_bits is too large for 64-bit fingerprints")
    flips = _flips(size)
    checks = [sum(1 << (i - 1) for i in range(1, size + 1) if i >> b & 1) for b in range(size.bit_length())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in range(parts):
                word = (prints.view(np.uint64) >> np.uint64(part * width)).astype(np.int64) & ((1 << size) - 1)
                syndrome = sum((np.bitwise_count(word & c).astype(np.int64) & 1) << b for b, c in enumerate(checks))
                anchors = word[:, None] ^ flips[syndrome]
                home = np.zeros(anchors.shape, bool)
                home[:, 0] = True
                wanted = home | (syndrome != 0)[:, None]
                owner = np.broadcast_to(prints[:, None], anchors.shape)[wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[wanted] * parts + part), pa.array(owner), pa.array(home[wanted])],
                    ["anchor", "fingerprint", "home"],
                )

    return prints.mapInArrow(run, "anchor long, fingerprint long, home boolean")


def close_prints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints in ``prints`` that differ in at most
    ``max_bits`` bits; a pair may come more than once."""
    copies = anchored(prints, max_bits)
    home = copies.where("home").select("anchor", F.col("fingerprint").alias("a"))
    near = copies.select("anchor", F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes the copies to be as small as the fingerprints they are made from, and would broadcast them.
    return home.join(near.hint("merge"), (home.anchor == near.anchor) & (F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most
    ``max_bits`` differing bits.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id of the group. Texts without words share fingerprint 0
    and are linked like any others. Repeated rows get equal results; a null doc_id stays null
    and names no group. Other columns of ``docs`` are ignored.
    """
    prints = staging.staged_texts(fingerprints(docs, shingle, seed), "fingerprints")
    classes = staging.staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_prints(classes.select("fingerprint"), max_bits))
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest doc_id stays.
    Rows without a doc_id stay as they are; rows that repeat a doc_id count as one document."""
    groups = near_copy_groups(docs, shingle, max_bits)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
