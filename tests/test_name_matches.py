"""Similar names against comparing all pairs. All names are made up for the test."""

from __future__ import annotations

import random

import pytest

from claimsflow.operators.name_matches import drug_name_matches, names_that_meet, similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_equals_all_pairs(spark, distance):
    draw = random.Random(distance)
    names = {"".join(draw.choices("ABé😀", k=draw.randint(1, 6))) for _ in range(150)}
    for _ in range(60):  # long names with a common end, some of them a few edits apart
        name = "".join(draw.choices("QWERTZ", k=7)) + " HYDROCHLORIDE"
        names |= {name, name.replace("W", "", 1), name.replace("E", "RE", 1)}
    rows = [(f, n) for n in names for f in ("x", "y")]
    got = {tuple(r) for r in similar_names(spark.createDataFrame(rows, "field string, name string"), distance).collect()}
    want = {(f, a, b, edits(a, b)) for a in names for b in names for f in ("x", "y")
            if a.encode() < b.encode() and edits(a, b) <= distance}
    assert want and got == want


def test_common_letter_pairs_bring_nobody_together(spark):
    """Names with one ending meet at their own letters, not at the ending's."""
    draw = random.Random(4)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    names = ["".join(draw.sample(letters, 5)) + " SODIUM" for _ in range(2000)]
    met = names_that_meet(spark.createDataFrame([("x", n) for n in names], "field string, name string"), 2)
    assert met.count() < 20 * len(names)  # of two million pairs


def test_likely_name(spark):
    rows = [("ASPIRIN", "A")] * 3 + [("ASPIRINE", "B"), ("ASPRIN", None), ("", "AB"), (None, "XYZ")]
    got = {tuple(r) for r in drug_name_matches(spark.createDataFrame(rows, "Brnd_Name string, Gnrc_Name string")).collect()}
    assert got == {("Brnd_Name", "ASPIRINE", "ASPIRIN", 1, 1, 3), ("Brnd_Name", "ASPRIN", "ASPIRIN", 1, 1, 3),
                   ("Brnd_Name", "ASPRIN", "ASPIRINE", 2, 1, 1), ("Gnrc_Name", "B", "A", 1, 1, 3),
                   ("Gnrc_Name", "AB", "A", 1, 1, 3), ("Gnrc_Name", "B", "AB", 1, 1, 1)}
