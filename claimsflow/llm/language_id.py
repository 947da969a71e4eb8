"""Language identification for whole and mixed-language texts.

The script of a word narrows the languages it can be in, letter trigrams score
the word in each of them, and a Viterbi pass with a penalty for switching joins
words into spans of one language. A text's language is the one that covers most
of its letters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsflow.llm.text_arrays import mixed, row_of, text_slices

BUCKETS = 1 << 15
UNKNOWN = "und"

# First and last code point of the letters of each script (Unicode blocks).
SCRIPTS = [
    ("latin", 0x0041, 0x024F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x0370, 0x03FF),
    ("greek", 0x1F00, 0x1FFF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x06FF), ("devanagari", 0x0900, 0x097F),
    ("bengali", 0x0980, 0x09FF), ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F),
    ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("hangul", 0xAC00, 0xD7AF),
    ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("han", 0x20000, 0x2FA1F),
]
SCRIPT_IDS = {name: i + 1 for i, name in enumerate(dict.fromkeys(s[0] for s in SCRIPTS))}


class LanguageModel(NamedTuple):
    """Learned languages in sorted order, their trigram scores and their scripts."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray
    script: np.ndarray
    buckets: np.ndarray
    letters_before: np.ndarray


@lru_cache(maxsize=1)
def _code_points() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case form, script id (0: neither letter nor mark) and whether it is a letter, of every code point."""
    lower = np.arange(0x110000, dtype=np.uint32)
    script, is_letter = np.zeros(0x110000, np.uint8), np.zeros(0x110000, bool)
    for code in range(0x110000):
        char = chr(code)
        kind = unicodedata.category(char)[0]
        if kind in "LM":
            script[code] = 255
            is_letter[code] = kind == "L"
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
    for name, first, last in SCRIPTS:
        block = script[first:last + 1]
        block[block > 0] = SCRIPT_IDS[name]
    return lower, np.where(script == 255, len(SCRIPT_IDS) + 1, script).astype(np.uint8), is_letter


def find_words(texts: list[str]) -> Words:
    """Runs of letters in each text, with the hashed trigram around every letter.

    Marks belong to the letter before them; emoji hold marks, too, but no letter.
    """
    lower, scripts, is_letter = _code_points()
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    script = scripts[codes]
    letter = script > 0
    edge = np.zeros(len(codes) + 1, bool)
    edge[np.concatenate(([0], np.cumsum(sizes)))] = True
    own = is_letter[codes]
    if (letter & ~own).any():
        place = np.arange(len(codes), dtype=np.int32)
        run = np.maximum.accumulate(np.where(edge[:-1] | ~letter, place, 0))
        letter &= np.maximum.accumulate(np.where(own, place, -1)) >= run
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.concatenate(([False], letter))[:-1]))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.concatenate((letter, [False]))[1:])) + 1
    begins = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))
    at = np.flatnonzero(letter)
    padded = np.zeros(len(codes) + 2, np.uint64)
    padded[1:-1] = np.where(letter, lower[codes], 0)
    trigram = (padded[at] << np.uint64(42)) | (padded[at + 1] << np.uint64(21)) | padded[at + 2]
    buckets = (mixed(trigram) & np.uint64(BUCKETS - 1)).astype(np.int64)
    return Words(starts, ends, begins, script[starts], buckets, np.searchsorted(at, starts))


def _viterbi(scores: np.ndarray, begins: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each word; all texts advance together, one word a step."""
    sizes = np.diff(begins)
    order = np.argsort(-sizes, kind="stable")
    first = begins[:-1][order]
    alive = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
    own = np.arange(scores.shape[1], dtype=np.min_scalar_type(scores.shape[1]))
    came_from = np.zeros(scores.shape, own.dtype)
    value = np.zeros((len(sizes), scores.shape[1]), scores.dtype)
    for step, n in enumerate(alive):
        now, at = value[:n], first[:n] + step
        top = now.argmax(axis=1)
        switched = np.take_along_axis(now, top[:, None], 1) - penalty
        came_from[at] = np.where(switched > now, top[:, None], own)
        value[:n] = np.maximum(now, switched) + scores[at]
    labels = np.zeros(len(scores), own.dtype)
    state = value.argmax(axis=1).astype(own.dtype)
    for step in range(len(alive) - 1, -1, -1):
        at = first[:alive[step]] + step
        labels[at] = state[:alive[step]]
        state[:alive[step]] = came_from[at, state[:alive[step]]]
    return labels


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> pa.RecordBatch:
    """Language, share of letters it covers, and spans (character offsets) of each text."""
    words = find_words(texts)
    n, languages = len(words.starts), len(model.languages)
    if n and languages:
        scores = np.add.reduceat(model.scores[words.buckets], words.letters_before, axis=0)
        known = model.scripts[words.script]
        scores = np.where(known, scores, np.where(known.any(axis=1), -1e6, 0)[:, None])
        labels, counted = _viterbi(scores, words.begins, penalty), known.any(axis=1)
    else:
        labels, counted = np.zeros(n, np.uint8), np.ones(n, bool)
    row, size = row_of(words.begins, n), words.ends - words.starts
    letters = np.bincount(row * max(1, languages) + labels, size * counted,
                          len(texts) * max(1, languages)).reshape(len(texts), -1)
    total = np.bincount(row, size, len(texts))
    found = (total > 0) & (languages > 0)
    names = np.array([*model.languages, UNKNOWN], object)
    begin = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) | (np.diff(labels.astype(int), prepend=-1) != 0))
    base = np.concatenate(([0], np.cumsum([len(t) for t in texts])))[row[begin]]
    last = np.append(begin[1:], n)[:len(begin)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(words.starts[begin] - base, pa.int64()), pa.array(words.ends[last] - base, pa.int64()),
         pa.array(names[labels[begin]] if languages else np.full(len(begin), UNKNOWN), pa.string())],
        ["start", "end", "lang"])
    offsets = np.searchsorted(row[begin], np.arange(len(texts) + 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(names[np.where(found, letters.argmax(axis=1), languages)], pa.string()),
         pa.array(np.where(found, letters.max(axis=1) / np.maximum(total, 1), 0.0)),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
        ["lang_pred", "score", "spans"])


def train_language_model(docs: DataFrame, docs_per_language: int = 4000,
                         lang: str = "lang") -> LanguageModel:
    """Learn trigram scores from labelled texts.

    At most about ``docs_per_language`` texts of each language are used, drawn by
    a hash of the text, so the model does not depend on partitioning. Rows with a
    null language or text are not used.
    """
    labelled = docs.select("text", F.col(lang).cast("string").alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((256, 0), bool))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages
                           for x in (name, min(1.0, docs_per_language / sizes[name]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    width = BUCKETS + 256

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), width), np.int64)
        for batch in text_slices(batches):
            words = find_words(batch["text"].to_pylist())
            code = np.searchsorted(languages, batch["lang"].to_pylist())
            word_lang = code[row_of(words.begins, len(words.starts))]
            letter_lang = np.repeat(word_lang, np.diff(np.append(words.letters_before, len(words.buckets))))
            counts += np.bincount(letter_lang * width + words.buckets, minlength=counts.size).reshape(counts.shape)
            counts += np.bincount(word_lang * width + BUCKETS + words.script, minlength=counts.size).reshape(counts.shape)
        code, item = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(item), pa.array(counts[code, item])],
                                         ["code", "item", "n"])

    parts = (labelled.where(drawn).repartition(8).mapInArrow(count, "code long, item long, n long")
             .groupBy("code", "item").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((width, len(languages)))
    counts[parts["item"], parts["code"]] = parts["n"]
    trigrams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                         scripts > 0.001 * scripts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, key: Column,
                       switch_penalty: float = 12.0) -> DataFrame:
    """One row per text: ``key``, ``lang_pred``, ``score`` and the language ``spans``.

    A null text, or one without a letter, is ``und`` with score 0 and no spans.
    Words in a script that no learned language uses count for none of them; a text of
    such words alone gets the first language with score 0. Of languages that cover equally
    many letters, the first in sorted order wins.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = label_texts(batch["text"].fill_null("").to_pylist(), model, switch_penalty)
            yield pa.RecordBatch.from_arrays([batch["key"], *found.columns], ["key", *found.schema.names])

    rows = docs.select(key.alias("key"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(label, f"key {kind}, lang_pred string, score double, "
                                  "spans array<struct<start:bigint,end:bigint,lang:string>>")
