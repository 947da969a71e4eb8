"""Names that are a few typing errors apart.

Comparing every name with every other would not scale. Two names at most ``k`` edits apart
share one of their ``2k + 1`` rarest pairs of neighbouring letters, as an edit changes two such
pairs at most. Names meet at their rarest letter pairs only, so a common one brings nobody
together. Names too short to be sure of a shared pair meet at what is left of them after up
to ``k`` deletions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE = "\u0000"


def letter_pairs(name: Column) -> Column:
    """All pairs of neighbouring characters, with an edge mark before the first and after the last."""
    framed = F.concat(F.lit(EDGE), name, F.lit(EDGE))
    return F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.substr(framed, i, F.lit(2)))


def shortened(name: Column, deletions: int) -> Column:
    """The name and all it can become by up to ``deletions`` deletions."""
    forms = F.array(name)
    for _ in range(deletions):
        forms = F.array_union(forms, F.flatten(F.transform(forms, lambda form: F.transform(
            F.when(F.length(form) > 0, F.sequence(F.lit(1), F.length(form))).otherwise(F.array().cast("array<int>")),
            lambda i: F.concat(F.substr(form, F.lit(1), i - 1), F.substr(form, i + 1, F.length(form)))))))
    return forms


def names_that_meet(names: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of names (``name``, ``other``) worth comparing: all similar ones and few more."""
    pairs = names.select("field", "name", F.explode(letter_pairs(F.col("name"))).alias("pair"))
    rarity = pairs.groupBy("field", "pair").agg(F.count(F.lit(1)).alias("n"))
    rarest = pairs.join(rarity, ["field", "pair"]).groupBy("field", "name").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("n", "pair"))), 1, 2 * max_distance + 1)["pair"].alias("keys"))
    # If both names have fewer characters than this, edits can change all their letter pairs.
    short = names.where(F.length("name") < 2 * max_distance).select(
        "field", "name", F.transform(shortened(F.col("name"), max_distance),
                                     lambda form: F.concat(F.lit("="), form, F.lit("="))).alias("keys"))
    keyed = rarest.unionByName(short).select("field", "name", F.explode(F.array_distinct("keys")).alias("key"))
    close = F.abs(F.length("name") - F.length("other")) <= max_distance
    return keyed.join(keyed.withColumnRenamed("name", "other"), ["field", "key"]) \
        .where((F.col("name") < F.col("other")) & close).select("field", "name", "other").distinct()


def similar_names(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of different names in the same field that are at most ``max_distance`` edits apart.

    ``names`` has distinct rows of ``field`` and ``name``, without nulls. Returns ``field``, ``name``,
    ``other`` (the smaller of the two is ``name``) and ``distance``. An edit inserts, deletes or
    replaces one character.
    """
    return names_that_meet(names, max_distance) \
        .withColumn("distance", F.levenshtein("name", "other", max_distance)).where("distance >= 0")


def drug_name_matches(clean: DataFrame, fields: tuple[str, ...] = ("Brnd_Name", "Gnrc_Name"),
                      max_distance: int = 2) -> DataFrame:
    """Drug names so alike that one may be a misspelling of the other.

    The likelier spelling is that of more records, on a tie the one that sorts first. Null and
    empty names are left out.
    """
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("name")) for f in fields])
    counted = clean.select(F.inline(values)).where("name != ''").groupBy("field", "name").agg(
        F.count(F.lit(1)).alias("n"))
    found = similar_names(counted.select("field", "name"), max_distance)
    both = found.join(counted, ["field", "name"]).join(
        counted.select("field", F.col("name").alias("other"), F.col("n").alias("other_n")), ["field", "other"])
    first = F.col("n") >= F.col("other_n")  # ``name`` sorts before ``other``
    return both.select(
        "field", F.when(first, F.col("other")).otherwise(F.col("name")).alias("name"),
        F.when(first, F.col("name")).otherwise(F.col("other")).alias("likely_name"), "distance",
        F.least("n", "other_n").alias("n_records"), F.greatest("n", "other_n").alias("n_likely_records"))
