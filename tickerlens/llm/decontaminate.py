"""Documents that hold passages of a benchmark, found by greedy string tiling.

A test passage counts as leaked if tiles, runs of words that the document
shares with it, cover enough of its words.  Tiles may stand in any order, so
a passage whose sentences were moved about is caught too.  Case, punctuation
and white space do not matter.  In scripts written without spaces, such as
Chinese, Japanese and Thai, every character counts as a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.words import BETWEEN_LETTERS, Words, in_chunks, run_hashes

MIN_TILE = 5            # words in the shortest tile
MIN_COVERAGE = 0.8      # share of a test passage's words under tiles
BLOCK_BYTES = 32 << 20  # benchmark text that one pass over the documents looks for

NOT_ASCII = re.compile(r"[^\x00-\x7f]")
#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Tai, Balinese, Javanese, Chinese and Japanese.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\ua980-\ua9ff\uaa60-\uaa7f\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]")


@cache
def _spaced(char: str) -> str:
    """A non-ASCII character with blanks where words end: letters, digits and their accents stay, other signs become a blank."""
    kind = unicodedata.category(char)
    if char.isalnum():
        return f" {char} " if UNSPACED.match(char) else char
    if kind == "Cf" and char != "\u200b":  # soft hyphens and joiners stand inside words; the zero-width space ends one
        return ""
    return char if kind[0] == "M" else " "


def plain_words(text: str | None) -> str:
    """The text in lower case, with only ASCII signs and blanks left between its words."""
    text = (text or "").lower()
    return text if text.isascii() else NOT_ASCII.sub(lambda found: _spaced(found[0]), text)


def greedy_tiles(test: np.ndarray, text: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Tiles (start in test, start in text, length) of two arrays of word hashes.

    Takes the longest run of words that both still have unmarked, marks it in
    both, and repeats until no run of ``min_tile`` words is left.  Whether
    runs of some length are shared is told by Karp-Rabin hashes; since a
    shared run holds shorter ones, the greatest length is found by halving.
    """
    free = [np.ones(len(test), bool), np.ones(len(text), bool)]

    def runs(side: int, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free[side])])
        first = np.flatnonzero(taken[n:] == taken[:-n]) if n <= len(words) else np.zeros(0, np.int64)
        return first, run_hashes(words, first, n)

    tiles, longest = [], min(len(test), len(text))
    while True:
        low, high = min_tile - 1, longest
        while low < high:
            n = (low + high + 1) // 2
            if np.isin(runs(0, test, n)[1], runs(1, text, n)[1]).any():
                low = n
            else:
                high = n - 1
        if low < min_tile:
            return tiles
        longest = low
        (at_test, a), (at_text, b) = runs(0, test, low), runs(1, text, low)
        places: dict[int, list[int]] = {}
        shared = np.isin(b, a)
        for h, i in zip(b[shared].tolist()[::-1], at_text[shared].tolist()[::-1]):
            places.setdefault(h, []).append(i)
        for h, i in zip(a.tolist(), at_test.tolist()):
            if not free[0][i : i + low].all():
                continue
            spots = places.get(h, [])
            while spots and not free[1][spots[-1] : spots[-1] + low].all():
                spots.pop()
            if spots:
                j = spots.pop()
                free[0][i : i + low] = free[1][j : j + low] = False
                tiles.append((i, j, low))


class Passages:
    """Test passages with an index of their seeds, the runs of ``min_tile`` words."""

    def __init__(self, items: list, texts: list[str | None], min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE):
        self.items, self.min_tile, self.min_coverage = items, min_tile, min_coverage
        words = Words([plain_words(t).encode("utf-8", "surrogatepass") for t in texts], BETWEEN_LETTERS)
        self.words = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        first, seeds = words.ngrams(min_tile)
        order = np.argsort(seeds, kind="stable")
        self.seeds, first = seeds[order], first[order]
        self.passage = words.text_of(first)
        self.place = first - words.bounds[self.passage]

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, int]]:
        """Text, passage, coverage and longest tile of every leak."""
        for at, run in in_chunks(map(plain_words, texts)):
            words = Words(run, BETWEEN_LETTERS)
            first, hashes = words.ngrams(self.min_tile)
            hit = np.isin(hashes, self.seeds)
            first, hashes = first[hit], hashes[hit]
            text = words.text_of(first)
            for i in np.unique(text):
                found = np.unique(hashes[text == i])
                a, b = np.searchsorted(self.seeds, found), np.searchsorted(self.seeds, found, side="right")
                hits = np.repeat(a, b - a) + np.arange((b - a).sum()) - np.repeat(np.cumsum(b - a) - (b - a), b - a)
                for k in np.unique(self.passage[hits]):
                    # Tiles consist of shared seeds, so they cover no more than all shared seeds do.
                    under = np.zeros(len(self.words[k]), bool)
                    for step in range(self.min_tile):
                        under[self.place[hits[self.passage[hits] == k]] + step] = True
                    if under.mean() < self.min_coverage:
                        continue
                    tiles = greedy_tiles(self.words[k], words.hashes[words.bounds[i] : words.bounds[i + 1]], self.min_tile)
                    coverage = sum(t[2] for t in tiles) / len(under)
                    if coverage >= self.min_coverage:
                        yield at + int(i), int(k), coverage, max(t[2] for t in tiles)


def _blocks(benchmark: DataFrame, min_tile: int, min_coverage: float) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size."""
    items, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        items.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield Passages(items, texts, min_tile, min_coverage)
            items, texts, size = [], [], 0
    if items:
        yield Passages(items, texts, min_tile, min_coverage)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """All columns of ``documents`` and ``leaks``: the test passages in each whole text.

    ``leaks`` is an array of item_id, coverage and longest_tile, empty if the
    document is clean; an existing column of that name is replaced.  The
    benchmark is sent to the tasks in blocks of ``BLOCK_BYTES``, each looked
    for in a pass of its own, and documents are not shuffled.  Passages of
    fewer than ``min_tile`` words cannot be told from ordinary text and never
    match, nor do null ones.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item_type},coverage:double,longest_tile:int>>"
    found = F.array().cast(kind)
    for block in _blocks(benchmark, min_tile, min_coverage):
        found = F.concat(found, _leak_column(block, kind)("text"))
    return documents.withColumn("leaks", found)


def _leak_column(passages: Passages, kind: str):
    @F.pandas_udf(kind)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for i, k, coverage, longest in passages.leaks(texts.tolist()):
                out[i].append({"item_id": passages.items[k], "coverage": coverage, "longest_tile": longest})
            yield pd.Series(out)

    return leaks


def drop_leaking(documents: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that hold no test passage, with their columns as they were."""
    marked = find_leaks(documents.select(F.struct("*").alias("document"), "text"), benchmark, min_tile, min_coverage)
    return marked.where(F.size("leaks") == 0).select("document.*")
