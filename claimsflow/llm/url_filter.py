"""URL filtering with a bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL, which is ``.host/path`` with the
host in lower case. All rules share one bit string: a rule with m symbols owns
m + 1 neighbouring bits, and bit i says "the first i symbols have matched".
Reading one byte moves every rule at once with a shift and two masks, and many
URLs advance together as rows of a word matrix.

Glob syntax: ``*`` is any run without ``/``, ``**`` any run, ``?`` one byte
other than ``/``; every other byte stands for itself. A glob must match the
whole canonical URL.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


class SiteRule(NamedTuple):
    """Verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """Shift-And masks of several globs, packed into 64-bit words."""

    def __init__(self, globs: list[str]):
        literals, loops, self.starts, self.accepts = [], [], [], []
        for glob in globs:
            self.starts.append(len(literals))
            literals.append(None)
            loops.append(None)
            i = 0
            while i < len(raw := glob.encode()):
                if raw[i:i + 2] == b"**":
                    loops[-1], i = "any", i + 2
                elif raw[i:i + 1] == b"*":
                    loops[-1], i = loops[-1] or "segment", i + 1
                else:
                    literals.append(raw[i])
                    loops.append(None)
                    i += 1
            self.accepts.append(len(literals) - 1)
        words = max(1, -(-len(literals) // 64))
        self.step, self.stay = np.zeros((2, 256, words), np.uint64)
        for bit, (literal, loop) in enumerate(zip(literals, loops)):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if literal == ord("?"):
                self.step[:, word] |= mask
                self.step[ord("/"), word] &= ~mask
            elif literal is not None:
                self.step[literal, word] |= mask
            if loop:
                self.stay[:, word] |= mask
                if loop == "segment":
                    self.stay[ord("/"), word] &= ~mask
        self.initial = np.zeros(words, np.uint64)
        for bit in self.starts:
            self.initial[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, texts: list[str]) -> np.ndarray:
        """Boolean matrix: does glob j match text i as a whole?"""
        raw = [t.encode() for t in texts]
        lengths = np.array([len(r) for r in raw], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(raw) + b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        alive = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
        state = np.tile(self.initial, (len(raw), 1))
        for i, n in enumerate(alive):
            now, byte = state[:n], data[begins[:n] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
        ends = np.array(self.accepts)
        hit = (state[:, ends // 64] >> (ends % 64).astype(np.uint64)) & np.uint64(1)
        out = np.empty((len(raw), len(ends)), bool)
        out[order] = hit.astype(bool)
        return out


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, HOST, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: list[SiteRule], block_globs: list[str] = (),
                url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to each row; nothing is dropped.

    The longest matching site rule decides. Where none matches, a URL is
    blocked if one of ``block_globs`` matches and allowed otherwise, and
    ``rule`` is null. A null URL, or one without ``://``, has an empty host
    and path. Columns of these names that the input already has are replaced.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    automaton = GlobAutomaton([r.glob for r in ranked] + list(block_globs))

    @F.pandas_udf("int")
    def first_match(urls: pd.Series) -> pd.Series:
        hits = automaton.matches(urls.tolist())
        return pd.Series(np.where(hits.any(axis=1), hits.argmax(axis=1), -1))

    names = F.array(*[F.lit(r.name) for r in ranked]) if ranked else F.lit(None)
    verdicts = [r.verdict for r in ranked] + ["block"] * len(block_globs)
    host, path = url_host(F.col(url)), url_path(F.col(url))
    matched = pages.select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url],
        host.alias("host"), path.alias("path"),
        first_match(F.concat(F.lit("."), host, path)).alias("_match"))
    rule = F.when(F.col("_match").between(0, len(ranked) - 1), F.get(names, F.col("_match"))) \
        if ranked else F.lit(None).cast("string")
    verdict = F.coalesce(F.get(F.array(*map(F.lit, verdicts)), F.col("_match")), F.lit("allow")) \
        if verdicts else F.lit("allow")
    return matched.withColumns({"rule": rule, "verdict": verdict}).drop("_match")
