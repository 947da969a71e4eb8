"""Similar documents and vectors against all-pairs comparison. All data is made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimsflow.llm.groups import likely_among
from claimsflow.llm.shingle_join import one_of_each_group, similar_documents
from claimsflow.llm.vector_links import link_vectors


def components(ids, linked):
    label = list(range(len(ids)))
    for i, j in linked:
        old, new = label[i], label[j]
        label = [new if x == old else x for x in label]
    return [min(ids[j] for j in range(len(ids)) if label[j] == label[i]) for i in range(len(ids))]


@pytest.mark.parametrize("block", [2000, 3])
def test_similar_documents(spark, block):
    rnd = random.Random(2)
    rows = []
    for i in range(12):
        words = [f"w{rnd.randint(0, 300)}" for _ in range(rnd.choice([3, 60, 200]))]
        for _ in range(rnd.randint(1, 5)):
            words = list(words)
            words[rnd.randrange(len(words))] = f"n{rnd.randint(0, 99)}"
            rows.append((len(rows), " ".join(words).upper() if i % 2 else "\n".join(words)))
    sets = []
    for _, text in rows:
        w = text.lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))})
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = components([r[0] for r in rows], linked)
    odd = [(100, None), (101, ""), (102, " "), (100, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string")
    got = similar_documents(docs, 4, 85, block, block).select("key.doc_id", "n_shingles", "component.doc_id").collect()
    assert linked and len(got) == len(rows + odd)
    assert {tuple(r) for r in got} == {(i, len(s), c) for (i, _), s, c in zip(rows, sets, want)} | {
        (i, 0, i) for i, _ in odd}
    assert similar_documents(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, 1), (3, text, 2), (5, text + " end", 3), (7, "something else", 4), (8, None, 5)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string, n int"))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8] and kept.columns == ["doc_id", "text", "n"]


@pytest.mark.parametrize("block", [2048, 7])
def test_vector_links(spark, block):
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(9, 8))
    x = np.concatenate([b + rnd.normal(scale=0.06, size=(8, 8)) for b in base])
    rows = [(i, [float(v) for v in x[i]], int(i % 2)) for i in range(len(x))]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = [(i, j) for i in range(len(x)) for j in range(i) if i % 2 == j % 2 and unit[i] @ unit[j] >= 0.98]
    want = components(list(range(len(x))), near)
    odd = [(90, None, 1), (91, [0.0] * 8, 1), (92, [1.0, None], 1), (93, [float("nan")] * 8, 1),
           (94, rows[0][1], None), (95, [], 0), (96, [1.0, 2.0], 0)]
    got = link_vectors(spark.createDataFrame(rows + odd + rows[:1], "vec_id bigint, embedding array<double>, label int"),
                       block_rows=block).collect()
    count = [sum(i in p for p in near) for i in range(len(x))]
    assert near and len(got) == len(rows + odd) + 1
    assert {tuple(r) for r in got} == {(i, count[i], want[i], want[i] == i) for i in range(len(x))} | {
        (i, 0, i, True) for i, _, _ in odd}


def test_a_bitmap_keeps_all_keys_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("struct(id, 1 AS version) AS key", "id")
    kept = {r.id for r in likely_among(rows, rows.where("id % 10 = 0"), "key", bits=20).collect()}
    assert {i for i in range(0, 20_000, 10)} <= kept and len(kept) < 2_200
    assert likely_among(rows, rows.limit(0), "key").count() == 0
