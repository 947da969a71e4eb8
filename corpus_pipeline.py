"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir), works on what the one before it kept,
and is written as Parquet before the next begins, so a lost executor never costs
more than the stage it was in. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsflow.llm.decontamination import drop_leaks
from claimsflow.llm.passage_dedup import without_repeated_bytes
from claimsflow.llm.pieces import load_pieces, tokenize
from claimsflow.llm.quality_model import keep_good, train_quality_model
from claimsflow.llm.scratch import Scratch
from claimsflow.llm.shingle_join import one_of_each_group
from claimsflow.sources.tables import read_table


def good_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects, and those that insult or threaten."""
    return keep_good(docs, train_quality_model(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike or more."""
    return one_of_each_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first place of every 200-byte passage."""
    return without_repeated_bytes(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, by the model in the folder that TOKENIZER_DIR names."""
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokenize(docs, model, F.col("doc_id")).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality", good_prose),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark leaks", no_benchmarks),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written to the shared folder."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, data_dir))
    return docs
