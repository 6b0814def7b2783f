"""Phrases whose words occur together far more often than chance: names, idioms, set terms.

Best-first branch and bound. A branch is a first word with all phrases that start with it. A cut
after the first word bounds the score of every phrase in the branch by 1000 * n / f(first word),
as a phrase is never more frequent than its rest. So branches with rare first words come first.
They are grown in waves, word by word, and only prefixes that are frequent enough grow on. When
a language has ``top`` surviving phrases, branches that cannot reach the last one's score, ties
included, are never grown.

The corpus is written once as word codes (64-bit hashes, checked to be unique). Each step of
growth is a scan of these codes that counts phrases within tasks first, so a very common phrase
costs a row per batch. The scan skips positions by filters of a fixed size; what they let through
by chance is removed by exact joins afterwards, so results do not depend on their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.staging import ARROW_ROWS, BATCH_DOCS

LONGEST = 5
WAVE = 8  # first words of a wave are at most this many times as frequent as its rarest
FILTER_BITS = 24  # a filter has 2**24 bits, two megabytes
REMEMBERED = 200_000  # words a task keeps the codes of

# Punctuation and line breaks end a piece and become "."; A-Z become a-z.
_CLEAN = bytes.maketrans(b".,;:!?\n\v\f\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * 10 + b"abcdefghijklmnopqrstuvwxyz")
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class _Codes(dict):
    """The code of each word seen; 0 marks the end of a piece."""

    def __init__(self, seed: int) -> None:
        super().__init__({b".": 0})
        self.seed, self.new = seed, []

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word, self.seed) - 2**63 or 1
        self.new.append((code, word))
        return code


def _coded(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, codes, spelled) for each document; ``spelled`` has words that are new to the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes(seed)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, new = [], []
                for text in part.column(1):
                    words = text.as_buffer().to_pybytes().translate(_CLEAN) if text.is_valid else b""
                    words = (words + b".").replace(b".", b" . ").split()
                    rows.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                    new.append(codes.new)
                    codes.new = []
                flat = [x for words in new for x in words]
                spelled = pa.StructArray.from_arrays([pa.array([c for c, _ in flat], pa.int64()), pa.array([w for _, w in flat], pa.binary()).cast(pa.string())], ["code", "word"])
                ends = lambda lists: pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends(rows), pa.array(np.concatenate(rows))), pa.ListArray.from_arrays(ends(new), spelled)],
                    ["lang", "codes", "spelled"],
                )
                if len(codes) > REMEMBERED:
                    codes = _Codes(seed)

    picked = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string").alias("text"))
    return picked.mapInArrow(run, "lang string, codes array<long>, spelled array<struct<code: long, word: string>>")


def _filter(keys: DataFrame, *words: str) -> np.ndarray:
    """A bit set of fixed size that holds the words, or pairs of words, in ``keys``."""
    key = words[0] if len(words) == 1 else f"{words[0]} ^ shiftrightunsigned({words[1]}, 13)"
    bit = keys.select(F.expr(f"({key}) & {2**FILTER_BITS - 1}").alias("bit"))
    cells = bit.groupBy(F.expr("shiftright(bit, 5)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 31 AS INT)))").alias("bits"))
    rows, bits = cells.toArrow(), np.zeros(2 ** (FILTER_BITS - 5), np.uint32)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return bits


def _in(bits: np.ndarray, words: np.ndarray, after: np.ndarray | None = None) -> np.ndarray:
    key = words if after is None else words ^ (after.view(np.uint64) >> np.uint64(13)).view(np.int64)
    bit = key & (2**FILTER_BITS - 1)
    return (bits[bit >> 5] >> (bit & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def _tally(codes: np.ndarray, sizes: range, common: np.ndarray, first: np.ndarray | None, pair: np.ndarray | None) -> Iterator[list[np.ndarray]]:
    """For each size: the words of each phrase, how often it occurs, and the least and greatest
    code before and after it. Phrases that sort apart by chance come in parts."""
    text = np.concatenate(([0], codes, np.zeros(LONGEST, np.int64)))
    at = np.flatnonzero(text)
    if first is not None:
        at = at[_in(first, text[at])]
    mixed = text[at]
    for size in range(2, sizes.stop):
        word = text[at + size - 1]
        wanted = (word != 0) & _in(common, word)
        if size == 2 and pair is not None:
            wanted &= _in(pair, text[at], word)
        at, mixed = at[wanted], mixed[wanted] * 6364136223846793005 + word[wanted]
        if size < sizes.start or not len(at):
            continue
        order = at[np.argsort(mixed, kind="stable")]
        words = [text[order + i] for i in range(size)]
        new = np.concatenate(([True], np.any([w[1:] != w[:-1] for w in words], axis=0)))
        starts = np.flatnonzero(new)
        nothing = np.zeros(len(starts), np.int64)
        sides = [side.reduceat(text[order + i], starts) for i in (-1, size) for side in (np.minimum, np.maximum)]
        yield [*(w[starts] for w in words), *[nothing] * (LONGEST - size), np.diff(starts, append=len(order)), *sides]


def _counted(coded: DataFrame, sizes: range, common: np.ndarray, first: np.ndarray | None = None, pair: np.ndarray | None = None) -> DataFrame:
    """(lang, w1 to w5, f, inside) for all phrases of the given sizes that the filters let
    through; ``inside``: one longer phrase, up to ``LONGEST`` words, holds every occurrence."""
    names = [*_WORDS, "f", "b0", "b1", "a0", "a1"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                docs = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for at in range(0, len(docs), 500):
                    for found in _tally(docs.slice(at, 500).flatten().to_numpy(), sizes, common, first, pair):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(found[0])), *map(pa.array, found)], ["lang", *names])

    rows = coded.select("lang", "codes").mapInArrow(run, f"lang string, {', '.join(f'{n} long' for n in names)}")
    total = rows.groupBy("lang", *_WORDS).agg(F.sum("f").alias("f"), *(f(n).alias(n) for n, f in zip(names[6:], [F.min, F.max] * 2, strict=True)))
    inside = F.expr("w5 = 0 AND (b0 = b1 AND b0 <> 0 OR a0 = a1 AND a0 <> 0)").alias("inside")
    return total.select("lang", *_WORDS, "f", inside)


def _phrase(*words: str) -> str:
    return f"filter(array({', '.join(words or _WORDS)}), w -> w <> 0) AS phrase"


def _scored(found: DataFrame, known: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase in ``found``; ``known`` has the counts of all parts."""
    cut = found.selectExpr("lang", "phrase", "f AS a", "explode(sequence(1, size(phrase) - 1)) AS k")
    cut = cut.selectExpr("*", "slice(phrase, 1, k) AS first", "slice(phrase, k + 1, size(phrase) - k) AS rest")
    scores = cut.join(known.selectExpr("lang", "phrase AS first", "f AS l"), ["lang", "first"])
    scores = scores.join(known.selectExpr("lang", "phrase AS rest", "f AS r"), ["lang", "rest"]).join(totals, "lang")
    exact = F.expr("(1000BD * CAST(a AS DECIMAL(14,0)) * CAST(n AS DECIMAL(18,0))) DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    worst = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    return scores.groupBy("lang", "phrase", "a", "n").agg(worst).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _spelled(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """``phrases`` with the words themselves in place of their codes."""
    words = phrases.select("*", F.posexplode("phrase").alias("place", "code")).join(names, "code")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    rest = [c for c in phrases.columns if c not in ("lang", "phrase")]
    return words.groupBy("lang", "phrase", *rest).agg(text.alias("text")).select("lang", F.col("text").alias("phrase"), *rest)


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = 2000, least: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language by how much more often their words
    occur together than apart.

    ``docs`` has text and lang; a null lang is ``und``. A-Z count as lower case; phrases never
    cross punctuation or line breaks. A phrase that occurs a >= ``least`` times scores
    floor(1000 * a * n / (l * r)) at its weakest cut into parts that occur l and r times; n is
    the number of words of the language. Phrases that only ever occur inside one longer phrase
    are left out. Returns lang, rank (from 1), phrase, a, l, r, n, score; ties go to the more
    frequent phrase, then by code point. Null and empty texts have no words; repeated rows count
    each time; other columns are ignored. A language without such phrases has no rows.
    """
    # Whole documents are long rows: Spark's usual 10,000 at a time fill an executor's memory.
    with staging.setting(docs.sparkSession, ARROW_ROWS, str(BATCH_DOCS)):
        return _collocations(docs, top, least)


def _collocations(docs: DataFrame, top: int, least: int) -> DataFrame:
    for seed in count(42):  # another seed in the rare case that two words share a code
        coded = staging.staged(_coded(docs, seed), "word-codes")
        names = staging.staged(coded.select(F.inline("spelled")).distinct(), "words")
        if names.groupBy("code").count().where("count > 1").isEmpty():
            break
    words = coded.select("lang", F.explode("codes").alias("w1")).where("w1 <> 0").groupBy("lang", "w1").agg(F.count("*").alias("f"))
    words = staging.staged(words, "word-counts")
    totals = staging.staged(words.groupBy("lang").agg(F.sum("f").alias("n")), "word-totals")
    words = words.where(F.col("f") >= least)
    common = _filter(words, "w1")

    goals, survivors, rarest = totals.withColumn("goal", F.lit(0).cast("long")), None, least
    while True:
        branches = words.where(F.col("f") >= rarest).join(goals, "lang").where("1000BD * n DIV f >= goal")
        rarest = branches.agg(F.min("f")).first()[0]
        if rarest is None:
            break
        wave = branches.where(F.col("f") < rarest * WAVE).select("lang", "w1")
        grown = lambda sizes, **by: _counted(coded, sizes, common, **by).where(F.col("f") >= least).join(wave, ["lang", "w1"], "left_semi")
        pairs = staging.staged(grown(range(2, 3), first=_filter(wave, "w1")), "phrases")
        longer = staging.staged(grown(range(3, LONGEST + 1), pair=_filter(pairs, "w1", "w2")), "phrases")
        found = pairs.unionByName(longer).selectExpr("lang", _phrase(), "f", "inside")
        rests = longer.where("NOT inside").selectExpr("lang", "explode(transform(sequence(2, 4), k -> slice(array(w1, w2, w3, w4, w5), k, 5))) AS rest")
        asked = rests.selectExpr("lang", "filter(rest, w -> w <> 0) AS phrase").where("size(phrase) > 1").distinct()
        parts = _counted(coded, range(2, LONGEST), common, pair=_filter(asked.selectExpr("phrase[0] AS w1", "phrase[1] AS w2"), "w1", "w2"))
        parts = parts.selectExpr("lang", _phrase(), "f").join(asked, ["lang", "phrase"], "left_semi")
        known = words.selectExpr("lang", _phrase("w1"), "f").unionByName(found.drop("inside")).unionByName(parts).distinct()
        new = _spelled(_scored(found.where("NOT inside"), known, totals), names)
        survivors = staging.staged(_ranked(new if survivors is None else survivors.unionByName(new), top).drop("rank"), "phrase-scores")
        last = _ranked(survivors, top).where(F.col("rank") == top).selectExpr("lang", "score AS goal")
        goals = staging.staged(totals.join(last, "lang", "left").selectExpr("lang", "n", "coalesce(goal, 0) AS goal"), "phrase-goals")
        rarest *= WAVE
    if survivors is None:
        survivors = docs.sparkSession.createDataFrame([], "lang string, phrase string, a long, l long, r long, n long, score long")
    return _ranked(survivors, top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
