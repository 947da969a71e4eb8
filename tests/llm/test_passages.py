"""Removal of repeated passages against a plain search of every window.

All texts are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from claimsflow.llm import text_arrays
from claimsflow.llm.passage_dedup import drop_repeated_bytes, drop_repeated_words, without_repeated_bytes

SCHEMA = "doc_id bigint, text string"


def texts() -> list[tuple]:
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 6)))
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)]
    rows = [(i, f"{' '.join(word() for _ in range(rnd.randint(0, 40)))} {rnd.choice(shared)}\n{word()}")
            for i in range(40)]
    rows += [(50, rows[3][1]), (50, rows[3][1]), (51, None), (52, ""), (53, " \t "), (54, "ab " * 200), (None, shared[0])]
    return rows


def expected(rows, cut, window, keep_first, join):
    docs = sorted(set(rows), key=lambda r: -1 if r[0] is None else r[0])
    parts = [cut((t or "").encode()) for _, t in docs]
    places = [(tuple(p[k:k + window]), i, k) for i, p in enumerate(parts) for k in range(len(p) - window + 1)]
    counts, seen, gone = Counter(w for w, _, _ in places), set(), [[False] * len(p) for p in parts]
    for w, i, k in places:
        if (w in seen) if keep_first else counts[w] > 1:
            gone[i][k:k + window] = [True] * window
        seen.add(w)
    return {(d[0], len(p), sum(g), join(x for x, out in zip(p, g) if not out)) for d, p, g in zip(docs, parts, gone)}


@pytest.mark.parametrize("largest_group", [20_000, 2])
def test_repeated_words(spark, largest_group):
    rows = texts()
    got = drop_repeated_words(spark.createDataFrame(rows, SCHEMA), 8, largest_group).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got} == expected(
        rows, lambda b: re.findall(rb"[^\x20\x09-\x0D]+", b), 8, True, b" ".join)


@pytest.mark.parametrize("keep_first,largest_group", [(False, 20_000), (True, 20_000), (False, 2)])
def test_repeated_bytes(spark, keep_first, largest_group):
    rows = texts()
    got = drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA), 40, keep_first, largest_group).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in got} == expected(
        rows, list, 40, keep_first, bytes)


def test_columns_stay_and_an_empty_table_is_fine(spark):
    docs = spark.createDataFrame([(1, "x" * 30 + "é" * 100, "k"), (2, "é" * 100, None)], SCHEMA + ", row string")
    left = {r.doc_id: r for r in without_repeated_bytes(docs, 40).collect()}
    assert left[1].row == "k" and left[1].text.startswith("x" * 30) and left[2].text == ""
    assert without_repeated_bytes(docs.limit(0), 40).columns == docs.columns
    assert drop_repeated_words(docs.limit(0)).count() == 0


def test_a_task_may_begin_with_empty_texts(monkeypatch):
    monkeypatch.setattr(text_arrays, "_powers", {})
    none = np.zeros(0, np.int64)
    assert len(text_arrays.word_hashes(np.zeros(0, np.uint8), none, none)) == 0
