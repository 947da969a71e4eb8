"""Manifest proofs against trees built level by level."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from claimsflow.llm import merkle


def h(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Levels of a tree from the leaves up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(levels, i):
    path = []
    for nodes in levels[:-1]:
        first = i // 16 * 16
        path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        i //= 16
    return path


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 273, 700])
def test_places_in_the_log(n):
    leaves = [h(str(i)) for i in range(n)]
    levels = plain_tree(leaves)
    log = merkle.build_log(leaves, merkle.height(n))
    assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for level, nodes in enumerate(levels):
        places = [merkle.place(level, i, n) for i in range(len(nodes))]
        assert [log[p] for p in places] == nodes
        if level:  # a node directly follows its last child
            assert all(log[p - 1] == levels[level - 1][min(16 * i + 15, len(levels[level - 1]) - 1)]
                       for i, p in enumerate(places))


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs(spark, levels):
    rnd = random.Random(3)
    sizes = {None: 3, "": 1, "b": 700, "a": 17, "é": 16, "z": 257} | {f"s{i}": 1 for i in range(20)}
    rows = [(g, i, h(f"{g}{i}"), f"{g}/{i}") for g, n in sizes.items() for i in range(n)]
    rows += [("a", 5, h("a5"), "again"), ("a", None, h("none"), "no place")]
    shuffled = rnd.sample(rows, len(rows))
    got = merkle.prove_rows(spark.createDataFrame(shuffled, "group string, at int, digest string, key string"), levels) \
        .withColumn("folded", merkle.folded_root(F.col("digest"), F.col("path"))) \
        .withColumn("wrong", merkle.folded_root(F.lit(h("changed")), F.col("path"))) \
        .withColumn("siblings", merkle.siblings_digest(F.col("path"))).collect()
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, _, d in sorted((i is not None, i or 0, d) for x, i, d, _ in rows if x == g)])
             for g in order}
    top = plain_tree([trees[g][-1][0] for g in order])
    group_of = {key: g for g, _, _, key in rows}
    assert sorted(r.key for r in got) == sorted(group_of)
    for r in got:
        tree = trees[group_of[r.key]]
        ends = [plain_path(tree, i) + plain_path(top, order.index(group_of[r.key]))
                for i, d in enumerate(tree[0]) if d == r.digest]
        assert [tuple(s) for s in r.path] in ends
        assert r.group_root == tree[-1][0] and r.root == r.folded == top[-1][0] != r.wrong
        assert r.siblings == h("".join(a + b for a, b in map(tuple, r.path)))


def test_single_row_and_empty_table(spark):
    rows = spark.createDataFrame([(None, None, None, None)], "group string, at int, digest string, key string")
    assert tuple(merkle.prove_rows(rows).first()) == (None, "", [], "", "")
    assert merkle.prove_rows(rows.limit(0)).count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é:-")], "a int, b string, c string")
    assert row.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == h("2:12-4:é:-")
