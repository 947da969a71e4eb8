"""Document quality without hand-made labels.

Several rough rules each call a text good, bad, or pass. Expectation-maximisation
over how often they agree estimates how accurate each rule is, which gives every
combination of votes a probability of being good. A linear scorer over hashed
character patterns then learns from these probabilities and judges each text.
These see only the shape of a text, so insults and threats have a verdict of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.abusive_words import abusive
from claimsflow.llm.text_arrays import mixed, row_of, text_slices, utf8, word_hashes, word_spans

BUCKETS = 1 << 10

# A rule reads one statistic: bad at or beyond the first bound, good at or within the second.
RULES = [
    ("upper_share", 0.50, 0.20),          # letters in upper case
    ("symbol_share", 0.04, 0.01),         # characters that prose rarely uses
    ("symbol_words", 0.15, 0.02),         # words without a letter or digit
    ("odd_words", 0.30, 0.05),            # words with such a character
    ("doubled_marks", 0.02, 0.005),       # neighbouring equal marks, as in "!!"
    ("repeated_words", 0.20, 0.02),       # words equal to the one before
    ("repeated_pairs", 0.50, 0.25),       # word pairs seen before in the text
    ("long_words", 0.20, 0.05),           # words over 25 bytes
]
PROSE = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\n\r.,;:'\"()-?!/"


class QualityModel(NamedTuple):
    """Weights of the hashed features, the estimated rule accuracies and the share of good texts."""

    weights: np.ndarray
    accuracy: np.ndarray
    good_share: float


def _classes() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: letter, capital, unusual symbol, and its class for patterns."""
    code = np.arange(256)
    capital = (code >= 65) & (code <= 90)
    letter = capital | ((code >= 97) & (code <= 122)) | (code >= 128)
    symbol = ~np.isin(code, np.frombuffer(PROSE, np.uint8)) & (code < 128)
    shape = np.where(letter, 97, code)
    shape[capital], shape[48:58] = 65, 48
    return letter, capital, symbol, shape.astype(np.uint64)


LETTER, CAPITAL, SYMBOL, SHAPE = _classes()
MARK = ~LETTER & (SHAPE > 32) & (SHAPE != 48) & (SHAPE != ord("."))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with the statistics that RULES reads; 0 where a text has no words."""
    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[at[1:]] - sums[at[:-1]]

    starts, ends, begins = word_spans(data, offsets)
    words = np.maximum(np.diff(begins), 1)
    letters, capitals = LETTER[data], CAPITAL[data]
    solid = np.concatenate(([0], np.cumsum(letters | ((data >= 48) & (data <= 57)))))
    odd = np.concatenate(([0], np.cumsum(SYMBOL[data])))
    doubled = MARK[data]
    doubled[1:] &= data[1:] == data[:-1]
    hashes = word_hashes(data, starts, ends)
    row = row_of(begins, len(starts))
    same_row = row[1:] == row[:-1]
    repeated = same_row & (hashes[1:] == hashes[:-1])
    pair = mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) + row[1:].astype(np.uint64)
    pair, pair_row = pair[same_row], row[1:][same_row]
    order = np.argsort(pair, kind="stable")
    again = order[1:][pair[order][1:] == pair[order][:-1]]
    return np.stack([
        total(capitals, offsets) / np.maximum(total(letters & (data < 128), offsets), 1),
        total(SYMBOL[data], offsets) / np.maximum(np.diff(offsets), 1),
        total(solid[ends] == solid[starts], begins) / words,
        total(odd[ends] > odd[starts], begins) / words,
        total(doubled, offsets) / np.maximum(np.diff(offsets), 1),
        np.bincount(row[1:][repeated], minlength=len(words)) / words,
        np.bincount(pair_row[again], minlength=len(words)) / words,
        total(ends - starts > 25, begins) / words,
    ], axis=1)


def votes(statistics: np.ndarray) -> np.ndarray:
    """0 for a pass, 1 for bad, 2 for good, one column per rule."""
    bad, good = np.array([r[1] for r in RULES]), np.array([r[2] for r in RULES])
    return np.where(statistics >= bad, 1, np.where(statistics <= good, 2, 0))


def features(data: np.ndarray, offsets: np.ndarray, statistics: np.ndarray) -> np.ndarray:
    """Square roots of hashed character-pattern shares, the statistics, and a constant."""
    n, shape = len(offsets) - 1, SHAPE[data]
    out = np.zeros((n, BUCKETS + len(RULES) + 1), np.float32)
    if len(shape) > 2:
        code = mixed((shape[:-2] << np.uint64(16)) | (shape[1:-1] << np.uint64(8)) | shape[2:]) % np.uint64(BUCKETS)
        row = row_of(offsets, len(data))[:-2]
        counts = np.bincount(row * BUCKETS + code.astype(np.int64), minlength=n * BUCKETS).reshape(n, BUCKETS)
        out[:, :BUCKETS] = np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None])
    out[:, BUCKETS:-1] = np.sqrt(statistics)
    out[:, -1] = 1
    return out


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray,
                        rounds: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """EM over vote patterns: how often each rule votes 0, 1 or 2 on bad and on good texts.

    Returns these frequencies (rule, class, vote), each pattern's probability of
    being good, and the share of good texts. It starts from the majority vote.
    """
    bad, good = (patterns == 1).sum(axis=1), (patterns == 2).sum(axis=1)
    posterior = (good + 0.5) / (good + 2.0 * bad + 1.0)
    onehot = (patterns[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - posterior), counts * posterior])
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        chance = np.einsum("cp,prv->rcv", weight, onehot) + 0.1
        chance /= chance.sum(axis=2, keepdims=True)
        logs = np.einsum("prv,rcv->pc", onehot, np.log(chance)) + np.log([1 - share, share])
        posterior = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return chance, posterior, float(share)


def fit_logistic(x: np.ndarray, target: np.ndarray, copies: np.ndarray, penalty: float = 1e-3,
                 steps: int = 400) -> np.ndarray:
    """Weights of a logistic model for probabilities, by accelerated gradient descent.

    Each row counts as often as ``copies`` says.
    """
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    target, part = target.astype(x.dtype), (copies / copies.sum()).astype(x.dtype)
    rate = x.dtype.type(4 / (part @ np.einsum("ij,ij->i", x, x) + 4 * penalty))
    for step in range(steps):
        error = part * (1 / (1 + np.exp(-x @ ahead)) - target)
        new = ahead - rate * (error @ x + penalty * ahead)
        weights, ahead = new, new + x.dtype.type(step / (step + 3)) * (new - weights)
    return weights


def draw_texts(docs: DataFrame, part: float) -> DataFrame:
    """Distinct texts of a share of the rows, with ``copies``, the drawn rows that hold each.

    Rows are drawn by a hash of all their columns, so copies of a text with ids of
    their own are drawn independently: a frequent text is one row that counts by
    its share of the corpus.
    """
    drawn = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_003)) < part * 1_000_003)
    return drawn.where(F.length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))


def train_quality_model(docs: DataFrame, sample_rows: int = 6000) -> QualityModel:
    """Estimate rule accuracies over all texts, then fit the scorer.

    The scorer learns from ``sample_rows`` distinct texts at most, weighted by their
    copies; the votes of all texts are counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            cast = votes(text_statistics(*utf8(batch["text"])))
            code, n = np.unique(cast @ 3 ** np.arange(len(RULES)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    texts = docs.select("text").where(F.length("text") > 0)
    found = texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return QualityModel(np.zeros(BUCKETS + len(RULES) + 1), np.ones(len(RULES)), 1.0)
    patterns = found["code"].to_numpy()[:, None] // 3 ** np.arange(len(RULES)) % 3
    chance, posterior, share = estimate_accuracies(patterns, found["n"].to_numpy().astype(float))
    good = np.full(3 ** len(RULES), share)
    good[found["code"]] = posterior

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = utf8(batch["text"])
            statistics = text_statistics(data, offsets)
            x = features(data, offsets, statistics)
            yield pa.RecordBatch.from_arrays(
                [batch["place"], batch["copies"], pa.array([r.tobytes() for r in x], pa.binary()),
                 pa.array(good[votes(statistics) @ 3 ** np.arange(len(RULES))])], ["place", "copies", "x", "good"])

    part = min(1.0, sample_rows / int(found["n"].sum()))
    drawn = draw_texts(docs, part).select(F.xxhash64("text").alias("place"), "copies", "text")
    sample = (drawn.mapInArrow(examples, "place long, copies long, x binary, good double")
              .orderBy("place").limit(sample_rows).toPandas())
    if sample.empty:
        return QualityModel(np.zeros(BUCKETS + len(RULES) + 1), np.ones(len(RULES)), share)
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), -1)
    right = chance[:, 0, 1] * (1 - share) + chance[:, 1, 2] * share
    accuracy = right / np.maximum(right + chance[:, 0, 2] * (1 - share) + chance[:, 1, 1] * share, 1e-9)
    return QualityModel(fit_logistic(x, sample["good"].to_numpy(), sample["copies"].to_numpy()), accuracy, share)


def _scores(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of being good; 0 for texts without a word."""
    data, offsets = utf8(column)
    x = features(data, offsets, text_statistics(data, offsets))
    worded = np.diff(word_spans(data, offsets)[2]) > 0
    return np.where(worded, 1 / (1 + np.exp(-(x @ model.weights).astype(float))), 0.0)


def score_quality(docs: DataFrame, model: QualityModel, key: Column, threshold: float = 0.4) -> DataFrame:
    """One row per text: ``key``, ``score`` (probability of being good), ``kept`` and ``toxic``.

    ``toxic`` marks insults and threats; it does not change the other two. Null and blank texts score 0 and are not kept. The threshold leans towards
    keeping, as a good text lost costs more than a bad one kept.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            value = _scores(batch["text"], model)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(value), pa.array(value >= threshold), pa.array(abusive(*utf8(batch["text"])))],
                ["key", "score", "kept", "toxic"])

    rows = docs.select(key.alias("key"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double, kept boolean, toxic boolean")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.4) -> DataFrame:
    """The rows that ``score_quality`` keeps and does not call toxic, with all their columns."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            fine = (_scores(batch["text"], model) >= threshold) & ~abusive(*utf8(batch["text"]))
            yield batch.filter(pa.array(fine))

    return docs.mapInArrow(select, docs.schema)
