"""Mix sources to target weights.

Every source's words are packed into blocks of fixed length, document after document. Sources
get targets by weight; a target stops at a multiple of the source's own size and the excess
goes to the others. A source then owns as many slots of the mix as its target fills. Slots draw
their output shards without replacement: what a shard gets of each source is a multinomial draw,
held to the targets over all shards. A source's slots run through a pseudorandom permutation of
its blocks, a new one for each pass, so no block comes twice before all came once. Joining
blocks by index tells how often each part of a document is taken.

Everything is DataFrame work, keyed by block, so a source with a third of all words is spread
over all tasks. The same rows and seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm.shuffles import permuted

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
GROUPS = 4096  # per source, for running totals in parallel
CHUNK = 4096  # slots made from one row

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 256
SHARD_BLOCKS = 1024


def _whole(column: Column) -> Column:
    return F.floor(column).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_PASSES) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share ``share`` times
    all words. No target exceeds ``most`` times its source: with sources in the order in which
    they fill up, those before the first that has room are full, and the rest share what is
    left by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = total.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    room = F.col("source_size") * F.lit(float(most))
    filling = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    all_words = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (all_words - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = weighted.withColumn("level", level).withColumn("room", room)
    open_from = F.when(F.col("room") > F.col("level") * F.col("weight"), F.struct(F.col("room") / F.col("weight"), "source", "level"))
    common = F.min(open_from).over(Window.partitionBy())["level"]
    return leveled.withColumn("common", common).select(
        "source", "source_size", F.least("room", F.col("common") * F.col("weight")).alias("target")
    )


def packed(docs: DataFrame, seed: int) -> DataFrame:
    """(doc_id, source, size, group, place, begin): each document's words and where they begin
    among its source's words. Documents follow one another in an order drawn by ``seed``."""
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = staging.staged(docs.select("doc_id", "source", words.alias("size")), "document-sizes")
    grouped = sized.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(GROUPS)))
    sums = grouped.groupBy("source", "group").agg(F.sum("size").alias("group_size"))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("of"), F.col("group").alias("in"), F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "group").orderBy("doc_id", "size")
    placed = grouped.withColumn("place", F.row_number().over(inside)).withColumn(
        "within", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    return placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("in"))).select(
        "doc_id", "source", "size", "group", "place", (F.col("start") + F.col("within")).alias("begin")
    )


def drawn_blocks(targets: DataFrame, seed: int, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """(source, slot, shard, pass, block): one row per slot of the mix."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    plan = targets.where("source_size > 0").withColumn("blocks", blocks)
    plan = plan.withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")).where("slots > 0")
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("first", F.coalesce(F.sum("slots").over(order), F.lit(0))).withColumn(
        "all_slots", F.sum("slots").over(Window.partitionBy())
    )
    chunks = plan.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), _whole((F.col("slots") - 1) / CHUNK))))
    begin = F.col("chunk") * CHUNK
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "source", "chunk").withColumn(
        "slot", F.explode(F.sequence(begin, F.least(begin + CHUNK, F.col("slots")) - 1))
    )
    turn = _whole(F.col("slot") / F.col("blocks"))
    return slots.select(
        "source",
        "slot",
        _whole(permuted(F.col("first") + F.col("slot"), F.col("all_slots"), F.lit(seed)) / shard_blocks).alias("shard"),
        turn.alias("pass"),
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source"), turn).alias("block"),
    )


def taken_parts(docs: DataFrame, targets_of: DataFrame, places: DataFrame, seed: int, block_words: int) -> DataFrame:
    """The parts that blocks cut documents into, each with ``times``, how often it is taken."""
    times = drawn_blocks(targets_of, seed, block_words).groupBy(F.col("source").alias("of"), F.col("block").alias("at")).agg(
        F.count("*").alias("times")
    )
    end = F.col("begin") + F.col("size")
    cut = places.withColumn(
        "block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(_whole(F.col("begin") / block_words), _whole((end - 1) / block_words))))
    )
    low = F.greatest(F.col("begin"), F.col("block") * block_words)
    high = F.least(end, (F.col("block") + 1) * block_words)
    parts = cut.withColumn("from_word", low - F.col("begin")).withColumn("words", high - low)
    # Spark cannot know how many rows a sequence makes, so it must not broadcast them.
    return parts.join(times.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left").withColumn(
        "times", F.coalesce("times", F.lit(0))
    )


def mixed_amounts(docs: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of every document the mix takes: one row per row of ``docs`` (doc_id, text,
    source) with doc_id, source, size (words), source_size, target (its source's) and taken
    (words, repeats counted; at most ``MOST_PASSES`` times size).

    Null and empty texts have size 0 and are taken 0 times. A null source is a source. Rows
    that repeat a doc_id are packed one after the other. Other columns are ignored.
    """
    places = packed(docs, seed)
    targets = staging.staged(source_targets(places.select("source", "size")), "source-targets")
    parts = taken_parts(docs, targets, places, seed, block_words)
    rows = parts.groupBy("source", "group", "place", "doc_id", "size").agg(
        F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).alias("taken")
    )
    about = targets.withColumnRenamed("source", "of")
    return rows.join(about, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mixed_documents(docs: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row for each pass that takes words of a
    document, with exactly the text taken. n_chars, where there is one, is counted anew.

    Documents without words are not taken. Rows that repeat a doc_id share the passes of one.
    """
    places = packed(docs, seed)
    targets = staging.staged(source_targets(places.select("source", "size")), "source-targets")
    parts = taken_parts(docs, targets, places, seed, block_words).where("size > 0")
    part = F.struct("from_word", F.col("words").cast("int").alias("words"), "times")
    whole = parts.groupBy("doc_id", "source", "group", "place").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    plans = whole.groupBy(F.col("doc_id").alias("planned_id")).agg(F.min("parts").alias("parts")).where(
        F.exists("parts", lambda p: p.times > 0)
    )
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(SPACED_WORD), F.lit(0))

    def text_of(turn: Column) -> Column:
        some = F.transform(
            F.filter("parts", lambda p: p.times > turn),
            lambda p: F.array_join(F.slice("spaced", (p.from_word + 1).cast("int"), p.words), ""),
        )
        return F.when(F.forall("parts", lambda p: p.times > turn), F.col("text")).otherwise(F.array_join(some, ""))

    rows = docs.join(plans, docs.doc_id.eqNullSafe(plans.planned_id)).withColumn("spaced", words)
    texts = rows.withColumn("taken_text", F.explode(F.array(*[text_of(F.lit(turn)) for turn in range(MOST_PASSES)])))
    now = {"text": F.col("taken_text"), "n_chars": F.char_length("taken_text").cast("long")}
    return texts.where(F.char_length("taken_text") > 0).select(*[now[c].alias(c) if c in now else F.col(c) for c in docs.columns])
