"""Find documents that hold passages of benchmark items.

A passage is a window of ``window`` consecutive words of an item (all its words, if it has
fewer). Word k-grams are winnowed: of every run of k-grams as long as a window, the least hash
is kept. Whoever shares a window shares its least hash, so joining the kept hashes of documents
with those of items misses nothing. Each hit is then extended to its whole window and compared
word by word with the distinct windows of all items. Only windows that are really shared are
joined with the items they come from, so a phrase that many documents and items have in common
pairs none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm.rolling import sliding_minima, stretch_hashes

WINDOW = 10
CHUNK = 10_000  # windows handed on at once
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: A-Z to a-z; any other ASCII character but a digit or letter to a space.
_FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters a-z in either case and characters beyond
    ASCII. Null has none."""
    return (text or "").encode().translate(_FOLD).split()


class Words:
    """A text's words with the hashes of their n-grams."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = words
        self.joined = b" ".join(words)
        self.ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)).astype(np.int64)

    def grams(self, size: int) -> np.ndarray:
        n = max(0, len(self.words) - size + 1)
        return stretch_hashes(self.joined, self.starts[:n], self.ends[size - 1 :]) if n else np.zeros(0, np.uint64)

    def minima(self, window: int) -> np.ndarray:
        """The least hash of every stretch of ``window`` words."""
        size = (window + 1) // 2
        return sliding_minima(self.grams(size), window - size + 1)

    def gram(self, at: int, size: int) -> bytes:
        return self.joined[self.starts[at] : self.ends[at + size - 1]]


def _item_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, window, hash, passage): every window of the items, with its least hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*batch.columns, strict=True):
                if words := words_of(text.as_py()):
                    found, length = Words(words), min(window, len(words))
                    hashes = found.minima(length).view(np.int64)
                    for low in range(0, len(hashes), CHUNK):
                        some = hashes[low : low + CHUNK]
                        passages = [found.gram(at, length).decode() for at in range(low, low + len(some))]
                        columns = [[item.as_py()] * len(some), np.full(len(some), length, np.int32), some, passages]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["item", "window", "hash", "passage"])

    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(run, "item string, window int, hash long, passage string").distinct()


def _hash_bits(passages: DataFrame) -> np.ndarray:
    """A bitmap with a bit for the low end of every hash in ``passages``, 64 bits for each hash but at
    most 16 MB, whatever the benchmark's size. A fuller one only lets more windows through to the
    exact join."""
    hashes = passages.select("hash").distinct()
    bits = 1 << min(27, max(15, (64 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    packed = np.zeros((bits // 2**15, 2**12), np.uint8)
    for row in parts.collect():
        packed[row.part - 1] = np.frombuffer(row.bitmap, np.uint8)
    return packed.ravel()


def shared_passages(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """(id, window, hash, passage, at): where ``texts`` (id, text) hold one of ``passages`` (window,
    hash, passage). Texts are read once and never shuffled; only windows whose least hash the
    items may have leave their task."""
    lengths = sorted(r["window"] for r in passages.select("window").distinct().collect())
    shared = texts.sparkSession.sparkContext.broadcast(_hash_bits(passages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        last = np.uint64(len(bits) * 8 - 1)
        for batch in batches:
            for name, text in zip(*batch.columns, strict=True):
                if not (words := words_of(text.as_py())):
                    continue
                found = Words(words)
                for length in lengths:
                    hashes = found.minima(length)
                    low = (hashes & last).astype(np.int64)
                    places = np.flatnonzero(bits[low >> 3] >> (low & 7).astype(np.uint8) & 1)
                    for start in range(0, len(places), CHUNK):
                        some = places[start : start + CHUNK]
                        passage = [found.gram(at, length).decode() for at in some.tolist()]
                        columns = [[name.as_py()] * len(some), np.full(len(some), length, np.int32), hashes[some].view(np.int64), passage, some]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "window", "hash", "passage", "at"])

    windows = texts.mapInArrow(run, "id string, window int, hash long, passage string, at long")
    return windows.join(passages.select("window", "hash", "passage").distinct(), ["window", "hash", "passage"], "left_semi")


def _covered(stretches: Column) -> Column:
    """How many words lie in any of the stretches (begin, end), sorted by begin."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))

    def add(so_far: Column, one: Column) -> Column:
        new = F.greatest(one.end - F.greatest(one.begin, so_far.upto), F.lit(0))
        return F.struct((so_far.n + new).alias("n"), F.greatest(so_far.upto, one.end).alias("upto"))

    return F.aggregate(stretches, start, add, lambda total: total.n)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit (words inside a passage of an item),
    n_items, items_sha256 (the items' ids as sorted strings, joined by commas) and contaminated.

    Null and empty texts have no words and hit nothing; an item without words is no item, one
    without item_id is named by an empty string, and rows that repeat an item_id are one item.
    An empty benchmark leaves every document clean. Rows that repeat a doc_id are judged by their
    own texts. Other columns are ignored.
    """
    passages = staging.staged(_item_passages(benchmark, window), "benchmark-passages")
    text = F.col("text").cast("string")
    row = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(text).cast("string"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row.alias("id"), text.alias("text"))
    hits = staging.staged_texts(shared_passages(texts.select("id", "text"), passages), "benchmark-hits")
    stretch = F.struct(F.col("at").alias("begin"), (F.col("at") + F.col("length")).alias("end"))
    longest = hits.groupBy("id", "at").agg(F.max("window").alias("length"))
    covered = longest.groupBy("id").agg(_covered(F.array_sort(F.collect_list(stretch))).alias("n_hit"))
    items = hits.select("id", "window", "passage").distinct().join(passages.select("window", "passage", "item").distinct(), ["window", "passage"])
    named = items.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    found = texts.select("doc_id", "id", n_words.alias("n_words")).join(covered.join(named, "id"), "id", "left")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a benchmark passage. Rows without a doc_id stay."""
    found = staging.staged(contamination(docs, benchmark, window).where("contaminated").select("doc_id"), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
