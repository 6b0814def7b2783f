"""Near copies among embeddings: vectors of one label whose cosine reaches a threshold.

Vectors are dealt to shards around pivots, which are vectors drawn by hash, so that dense regions
get more of them. A shard that is too large is dealt again. A vector has one home shard and joins
others whose border is near, so shards overlap. Each shard builds a robustly pruned search graph
(``flat_graph``); the adjacency lists of a vector are united over its shards; and each shard
searches the united lists for everything in range of its members. A vector counts what it finds
at home there, so nothing counts twice, and links leave the task as one row per vector.

Recall is audited: a bounded sample of vectors is compared with all others. If too few links were
found, the work is repeated with wider borders, at last so wide that any two linked vectors share
a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm import flat_graph
from ordermill.llm.components import connected_components

SHARD = 20_000  # vectors at home in a shard, half a minute's work; larger ones are dealt again
PIVOTS = 16
DEALS = 10  # each divides a shard by up to 16; only vectors that all point the same way stay together
AUDITED = 500
DEGREE, BEAM = 24, 32


def _rows(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(vectors: DataFrame) -> DataFrame:
    """(vec_id, kind, unit): each vector scaled to length one, null if it cannot be linked.
    ``kind`` tells label and dimension, which linked vectors share."""
    entries = vectors["embedding"].cast("array<double>")
    top = F.array_max(F.transform(entries, F.abs))
    usable = vectors["label"].isNotNull() & vectors["vec_id"].isNotNull() & F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    scaled = vectors.select(
        vectors["vec_id"].cast("long").alias("vec_id"),
        F.concat_ws("/", F.size("embedding"), vectors["label"].cast("string")).alias("kind"),
        F.when(usable & (top > 0), F.transform(entries, lambda c: c / top)).alias("v"),
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, c: total + c * c))
    return scaled.withColumn("length", length).select("vec_id", "kind", F.transform("v", lambda c: c / F.col("length")).alias("unit"))


def _dealt(members: DataFrame, large: DataFrame, turn: int, border: float) -> DataFrame:
    """Deal the members of the shards in ``large`` (shard, size) to smaller ones."""
    chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    share = F.least(F.lit(PIVOTS), F.ceil(2 * F.col("size") / SHARD)) / F.col("size")
    pivots = members.where("home").join(large, "shard").where(chance < share).groupBy("shard")
    pivots = pivots.agg(F.transform(F.array_sort(F.collect_list(F.struct("node", "unit"))), lambda p: p["unit"]).alias("pivots"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            units, pivots = _rows(batch["unit"]), _rows(batch["pivots"].flatten())
            many = batch["pivots"].value_lengths().to_numpy()
            first = np.cumsum(many) - many
            row = np.repeat(np.arange(len(many)), many)
            near = np.einsum("rd,rd->r", units[row], pivots)
            best = np.lexsort((-near, row))[first]
            gap = near[best][row] - near
            joined = (np.arange(len(row)) == best[row]) | (gap <= border * np.linalg.norm(pivots - pivots[best][row], axis=1))
            row, place = row[joined], (np.arange(len(row)) - first[row])[joined]
            home = batch["home"].to_numpy(zero_copy_only=False)[row] & (np.flatnonzero(joined) == best[row])
            shard = [f"{s}:{p}" for s, p in zip(batch["shard"].take(pa.array(row)).to_pylist(), place, strict=True)]
            kept = [batch[c].take(pa.array(row)) for c in ("node", "unit", "copies")]
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.string()), pa.array(home), *kept], ["shard", "home", "node", "unit", "copies"])

    return members.join(pivots, "shard").mapInArrow(run, "shard string, home boolean, node long, unit array<double>, copies long")


def _sharded(nodes: DataFrame, border: float) -> DataFrame:
    """(shard, home, node, unit, copies): each of ``nodes`` at home in one shard and a guest in
    those whose border is near."""
    members, done = nodes.select(F.col("kind").alias("shard"), F.lit(True).alias("home"), "node", "unit", "copies"), []
    for turn in range(DEALS):
        large = staging.staged(members.groupBy("shard").agg(F.count_if("home").alias("size")).where(F.col("size") > SHARD), "large-shards")
        done.append(members.join(large, "shard", "left_anti"))
        if large.isEmpty():
            break
        members = staging.staged(_dealt(members.join(large.select("shard"), "shard", "left_semi"), large, turn, border), "shard-members")
    else:
        done.append(members)
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return staging.staged(every, "shard-members")


def _graphs(members: DataFrame) -> DataFrame:
    """(node, near): the adjacency lists of all shards, united."""

    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        edges = flat_graph.build(_rows(shard["unit"].combine_chunks()), DEGREE, BEAM)
        ends = pa.array(np.concatenate(([0], np.cumsum((edges >= 0).sum(axis=1)))), pa.int32())
        return pa.table({"node": nodes, "near": pa.ListArray.from_arrays(ends, pa.array(nodes[edges[edges >= 0]]))})

    lists = members.select("shard", "node", "unit").groupBy("shard").applyInArrow(build, "node long, near array<long>")
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` names the smallest member of each one's group; unite the groups of a and b."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _searched(members: DataFrame, graph: DataFrame, threshold: float) -> DataFrame:
    """(node, links, root) for each member of a shard: how many vectors at home there are in
    range, and the smallest node that links within the shard lead to."""

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes, units, near = shard["node"].to_numpy(), _rows(shard["unit"].combine_chunks()), shard["near"].combine_chunks()
        owner = np.repeat(np.arange(len(nodes)), near.value_lengths().to_numpy())
        other = near.flatten().to_numpy()
        at = np.minimum(np.searchsorted(nodes, other), len(nodes) - 1)
        owner, at = owner[nodes[at] == other], at[nodes[at] == other]
        many = np.bincount(owner, minlength=len(nodes))
        edges = np.full((len(nodes), max(1, many.max())), -1)
        edges[owner, np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)] = at
        weight = shard["copies"].to_numpy() * shard["home"].to_numpy()
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for a, b in flat_graph.within(units, edges, threshold, BEAM):
            np.add.at(links, a, weight[b])
            root = _merged(root, a, b)
        return pa.table({"node": nodes, "links": links, "root": nodes[root]})

    return members.join(graph, "node").groupBy("shard").applyInArrow(search, "node long, links long, root long")


def _recall(nodes: DataFrame, links: DataFrame, threshold: float) -> float | None:
    """The share of links found, by comparing at most ``AUDITED`` vectors with all others."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(AUDITED).select("node", "kind", "unit").toPandas()
    by_kind = {kind: (rows.index.to_numpy(), np.stack(rows["unit"])) for kind, rows in sample.groupby("kind")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sample), np.int64)
        for batch in batches:
            kinds = batch["kind"].to_numpy(zero_copy_only=False)
            for kind, (places, units) in by_kind.items():
                if len(rows := np.flatnonzero(kinds == kind)):
                    here = batch.take(pa.array(rows))
                    total[places] += (units @ _rows(here["unit"]).T >= threshold) @ here["copies"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(sample["node"].to_numpy(np.int64)), pa.array(total)], ["node", "true"])

    true = nodes.mapInArrow(run, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    both = true.join(nodes.select("node", "copies"), "node").join(links, "node").select((F.col("true") - F.col("copies")).alias("true"), "links")
    found, every = both.agg(F.sum(F.least("links", "true")), F.sum("true")).first()
    return found / every if every else None


def near_vectors(vectors: DataFrame, threshold: float = 0.93, least_recall: float = 0.99) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``threshold``.

    ``vectors`` has vec_id, label and embedding. Returns a row per vector: vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id that links lead to, its own
    included), kept (it is that smallest one) and recall (the audited share of links found, null
    if no audited vector has any). No link is below the threshold.

    Vectors link with nothing if label, vec_id or vector is null, or if the vector is empty, zero or
    holds null or non-finite entries; vectors of different dimensions never link. Equal vectors
    are searched for once and link with each other; so do repeated rows. Different vectors with
    one vec_id share their links. An empty table gives no rows; other columns are ignored.
    """
    units = staging.staged(_units(vectors), "unit-vectors")
    nodes = units.where("unit IS NOT NULL").groupBy("kind", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = staging.staged(nodes, "distinct-vectors")
    widest = float(np.sqrt(1 - threshold**2))
    for border in (widest / 4, widest / 2, widest):
        members = _sharded(nodes, border)
        graph = staging.staged(_graphs(members), "vector-graph")
        found = staging.staged(_searched(members, graph, threshold), "vector-links")
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _recall(nodes, links, threshold)
        if recall is None or recall >= least_recall:
            break
    roots = connected_components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = nodes.join(links, "node").join(roots, "node", "left")
    known = known.select("kind", "unit", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    linked = units.join(known, ["kind", "unit"]).select("vec_id", "n_links", "component_id")
    alone = units.where("unit IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return linked.unionByName(alone).select("*", kept, F.lit(recall).cast("double").alias("recall"))
