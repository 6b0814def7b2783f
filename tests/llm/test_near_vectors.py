"""Near copies among embeddings against comparing all pairs, on vectors made up for the test."""

import numpy as np
import pytest

from ordermill.llm import near_vectors


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, small groups of near copies, a crowd of them and a crowd of equal ones."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(900, 16))
    near = base[:60].repeat(2, axis=0) + rng.normal(size=(120, 16)) * 0.15
    crowd = base[70] + rng.normal(size=(250, 16)) * 0.1
    rows = [v.tolist() for v in np.concatenate([base, near, crowd, base[80:81].repeat(200, axis=0), base[:20] * 3])]
    labels = [i % 2 if i < 900 else int(rng.integers(0, 2)) for i in range(len(rows))]
    odd = [(None, 0), ([], 0), ([0.0] * 16, 0), ([1.0] * 15 + [None], 0), ([float("nan")] * 16, 1), (rows[0], None), (rows[0][:5], 0), (rows[0][:5], 0)]
    return [(i, v, label, "clash") for i, (v, label) in enumerate([*zip(rows, labels, strict=True), *odd])]


def plain(vectors, threshold):
    near = {i: set() for i, *_ in vectors}
    usable = {}
    for i, v, label, _ in vectors:
        if v and label is not None and all(c is not None and np.isfinite(c) for c in v) and any(v):
            usable.setdefault((label, len(v)), []).append((i, np.array(v) / np.linalg.norm(v)))
    for rows in usable.values():
        ids, units = np.array([i for i, _ in rows]), np.array([u for _, u in rows])
        for a, b in zip(*np.nonzero(units @ units.T >= threshold), strict=True):
            if a != b:
                near[int(ids[a])].add(int(ids[b]))
    group = {i: i for i in near}
    for _ in near:
        new = {i: min([group[i], *(group[j] for j in near[i])]) for i in near}
        if new == group:
            break
        group = new
    return {i: (len(near[i]), group[i], group[i] == i) for i in near}


@pytest.mark.parametrize("shard", [20_000, 120])
def test_near_vectors(spark, vectors, shard, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", shard)
    want = plain(vectors, 0.93)
    rows = near_vectors.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int, node string")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert len(rows) == len(want) and got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, *_ in got.values()) >= 0.99 * sum(n for n, *_ in want.values())
    assert sum(got[i][1:] == want[i][1:] for i in want) >= 0.99 * len(want)
    assert rows[0].recall >= 0.99


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
