"""SentencePiece encoding and decoding with a unigram Viterbi search.

The pieces of a model file form a double-array trie over characters. A text is
cut into units that no piece can cross (spaces with the word after them), and
the best segmentation of all distinct units of a slice is found together: one
step moves every unit by one character. Characters that no piece covers become
byte pieces. Decoding joins the pieces and turns the white-space marker back
into spaces, so every text comes back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from claimsflow.llm.text_arrays import text_slices

MARKER = "▁"
UNITS = re.compile(r"\n| *[^ \n]+| +")
SLICE_BYTES = 2 << 20


class PieceModel(NamedTuple):
    """Vocabulary arrays. ``base``, ``check`` and ``piece`` are the double array."""

    codes: np.ndarray      # character -> trie code, 0 where no piece has the character
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray      # state -> piece id or -1
    scores: np.ndarray     # piece id -> log score
    byte_ids: np.ndarray   # byte -> id of its byte piece
    spelled: pa.Array      # piece id -> the bytes it stands for


def double_array(words: dict[tuple[int, ...], int], codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie of code sequences: from state s, code c leads to t = base[s] + c if check[t] == s."""
    children: list[dict[int, int]] = [{}]
    value = [-1]
    for word, number in words.items():
        node = 0
        for code in word:
            if code not in children[node]:
                children[node][code] = len(children)
                children.append({})
                value.append(-1)
            node = children[node][code]
        value[node] = number
    size = 2 * len(children) + 2 * codes + 2
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = np.zeros(size, bool)
    used[0] = True
    lowest, queue = 1, [(0, 0)]
    for node, state in queue:
        if not children[node]:
            continue
        steps = np.array(sorted(children[node]))
        at = lowest
        while True:
            free = np.flatnonzero(~used[at:at + 4096]) + at - steps[0]
            free = free[free >= 0]
            fits = free[~used[free[:, None] + steps].any(axis=1)] if len(free) else free
            if len(fits):
                break
            at += 4096
        base[state] = fits[0]
        targets = fits[0] + steps
        used[targets] = True
        check[targets] = state
        while used[lowest]:
            lowest += 1
        for step, target in zip(steps.tolist(), targets.tolist()):
            child = children[node][step]
            piece[target] = value[child]
            queue.append((child, target))
    return base, check, piece


def load_pieces(model_file: str) -> PieceModel:
    """Read a SentencePiece model file with byte pieces.

    Merge-ranked models carry ranks instead of log scores; a piece of rank r
    then scores -log(r + 2), as word frequencies fall by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    text = {i: model.id_to_piece(i) for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if any(MARKER in p.lstrip(MARKER) or "\n" in p for p in text.values()):
        raise ValueError("a piece crosses a word boundary; this model needs other units")
    byte_of = {i: int(model.id_to_piece(i)[3:5], 16) for i in ids if model.is_byte(i)}
    if len(byte_of) != 256:
        raise ValueError("the model has no byte pieces")
    raw = np.array([model.get_score(i) for i in ids])
    normal = [i for i in text if raw[i] > -1e8]
    scores = np.full(len(ids), -1e3)
    if all(float(s).is_integer() for s in raw[normal]):
        scores[list(text)] = -np.log(len(ids) + 2.0)
        scores[normal] = -np.log(2.0 - raw[normal])
    else:
        scores[normal] = raw[normal]
    alphabet = sorted({c for p in text.values() for c in p})
    codes = np.zeros(0x110000, np.int32)
    codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
    trie = double_array({tuple(codes[[ord(c) for c in p]].tolist()): i for i, p in text.items()}, len(alphabet))
    codes[ord(" ")], codes[ord(MARKER)] = codes[ord(MARKER)], 0
    byte_ids = np.zeros(256, np.int32)
    byte_ids[list(byte_of.values())] = list(byte_of)
    spelled = [bytes([byte_of[i]]) if i in byte_of else text.get(i, "").replace(MARKER, " ").encode() for i in ids]
    return PieceModel(codes, *trie, scores, byte_ids, pa.array(spelled, pa.binary()))


def _ragged(values: np.ndarray, begins: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the given rows of a ragged array; also their sizes."""
    sizes = np.diff(begins)[rows]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[:-1][rows] - ends + sizes, sizes)
    return values[at], sizes


def encode_units(units: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every unit, end to end, and the offsets at which units begin."""
    sizes = np.array([len(u) for u in units], np.int64)
    points = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    codes = model.codes[points]
    order = np.argsort(-sizes, kind="stable")
    first, longest = begins[:-1][order], sizes[order]
    # The best way to reach the end of character k is kept at k; a unit's start is worth 0.
    best, width, token = np.full(len(points), -np.inf), np.ones(len(points), np.int32), np.full(len(points), -1, np.int32)
    unknown = model.scores.min() - 10
    for i in range(int(sizes.max(initial=0))):
        n = int(np.searchsorted(-longest, -i, "left"))
        start = first[:n] + i
        score = best[start - 1] if i else np.zeros(n)
        worse = best[start] < score + unknown
        at = start[worse]
        best[at], width[at], token[at] = score[worse] + unknown, 1, -1
        state, end, at = np.zeros(n, np.int32), first[:n] + longest[:n], start
        while len(at):
            code = codes[at]
            following = model.base[state] + code
            alive = (code > 0) & (model.check[following] == state)
            at, end, score, state = at[alive], end[alive], score[alive], following[alive]
            start = start[alive]
            piece = model.piece[state]
            total = score + model.scores[piece]
            better = (piece >= 0) & (total > best[at])
            to = at[better]
            best[to], width[to], token[to] = total[better], (at - start + 1)[better], piece[better]
            at = at + 1
            inside = at < end
            at, end, score, state, start = at[inside], end[inside], score[inside], state[inside], start[inside]
    chosen = np.zeros(len(points), bool)
    at, floor = begins[1:] - 1, begins[:-1]
    while len(at):
        chosen[at] = True
        at = at - width[at]
        inside = at >= floor
        at, floor = at[inside], floor[inside]
    ends = np.flatnonzero(chosen)
    out, counts = token[ends].astype(np.int32), np.ones(len(ends), np.int64)
    missing = np.flatnonzero(out < 0)
    if len(missing):
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in points[ends[missing]]]
        counts[missing] = [len(r) for r in raw]
        whole = np.repeat(out, counts)
        whole[np.repeat(out < 0, counts)] = model.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        out = whole
    totals = np.concatenate(([0], np.cumsum(counts)))
    return out, totals[np.searchsorted(ends, begins)]


def encode_texts(texts: list[str], model: PieceModel) -> pa.ListArray:
    """Piece ids of each text. An empty text has none."""
    found = [UNITS.findall(" " + t) if t else [] for t in texts]
    which, units = pd.factorize(np.array([u for units in found for u in units], object))
    ids, begins = encode_units(list(units), model)
    ids, sizes = _ragged(ids, begins, which)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    rows = np.concatenate(([0], np.cumsum([len(u) for u in found]))).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends[rows], pa.int32()), pa.array(ids, pa.int32()))


def decode_texts(tokens: pa.ListArray, model: PieceModel) -> pa.Array:
    """Texts spelled by lists of piece ids; the space before the first word goes."""
    spelled = model.spelled.take(tokens.flatten())
    begins = tokens.offsets.to_numpy().astype(np.int64)
    _, offsets, data = spelled.buffers()
    if not len(spelled):
        return pa.array([b""] * len(tokens), pa.binary())
    at = np.frombuffer(offsets, np.int32)[begins - begins[0]]
    first = at[:-1][np.diff(at) > 0]
    rest = np.delete(np.frombuffer(data, np.uint8)[:at[-1]], first)
    at = (at - np.searchsorted(first, at)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(at), pa.py_buffer(rest)])


def tokenize(docs: DataFrame, model: PieceModel, key: Column) -> DataFrame:
    """One row per text: ``key``, ``tokens``, ``n_tokens`` and ``restored``.

    ``restored`` says that decoding the tokens gives back the text byte for byte.
    Null and empty texts have no tokens.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            text = batch["text"].fill_null("")
            tokens = encode_texts(text.to_pylist(), model)
            same = pc.equal(decode_texts(tokens, model), text.cast(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], tokens, pc.list_value_length(tokens).cast(pa.int64()), same],
                ["key", "tokens", "n_tokens", "restored"])

    rows = docs.select(key.alias("key"), "text")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, tokens array<int>, n_tokens bigint, restored boolean")
