"""Corpus queries: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsflow.llm.decontamination import find_leaks
from claimsflow.llm.html_text import extract_main_text
from claimsflow.llm.language_id import identify_languages, train_language_model
from claimsflow.llm.passage_dedup import drop_repeated_bytes, drop_repeated_words
from claimsflow.llm.pieces import load_pieces, tokenize
from claimsflow.llm.quality_model import score_quality, train_quality_model
from claimsflow.llm.shingle_join import similar_documents
from claimsflow.llm.url_filter import SiteRule, filter_urls
from claimsflow.llm.vector_links import link_vectors
from claimsflow.llm.whitening import whiten_embeddings
from claimsflow.sources.tables import read_table

SITE_RULES = [SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/"),
              SiteRule("block", "example.com", "/de/"), SiteRule("allow", "org", "/fr/")]
# Words in the host names of pill, casino and link-farm sites.
SPAM_WORDS = ("pills", "casino", "link-farm", "spam-farm")


def host_word_globs(words: tuple[str, ...]) -> list[str]:
    """Globs for hosts that hold one of ``words`` between dots or hyphens."""
    return [f"*{before}{word}{after}**" for word in words for before in ".-" for after in ".-/"]


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    The model learns from the documents whose CRC-32 of the id is not divisible
    by five; the rest are marked ``held_out`` and can measure accuracy.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = train_language_model(docs.where(fold != 0))
    key = F.struct("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"))
    return identify_languages(docs, model, key).select("key.*", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str, blocked_words: tuple[str, ...] = SPAM_WORDS) -> DataFrame:
    """Allow or block verdict for every page URL; hosts with a word of ``blocked_words`` are blocked."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, SITE_RULES, host_word_globs(blocked_words)).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def piece_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding restores its text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder named by
    the environment variable TOKENIZER_DIR.
    """
    model = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    return tokenize(docs, model, F.col("doc_id")).withColumnRenamed("key", "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of being good prose, the verdict, and whether it is toxic, for every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs), F.col("doc_id")).withColumnRenamed("key", "doc_id")


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 20-word windows that also start earlier, as counts and a digest."""
    left = drop_repeated_words(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed",
                       F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere, as counts and a digest."""
    left = drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, at a cosine of 0.98 within its label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, at equal variance."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 85 % alike or more."""
    found = similar_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)
    return found.select("key.doc_id", "n_shingles", F.col("component.doc_id").alias("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
