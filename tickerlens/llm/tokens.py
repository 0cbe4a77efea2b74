"""Exact token counts of texts, with the count at every prefix kept.

A byte-pair encoding of a word ends in exactly one token that fits the
encoding of what stands before it.  So the encodings of all prefixes of a
word follow from one another, each by a look at its last token only, and a
table of them answers what a text costs and how much of it fits a budget
without encoding anything again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KEPT = 500_000  # words and token pairs that a task remembers before it starts anew


class PrefixCounter:
    """Token counts under a byte-pair tokenizer whose words never span white space.

    Normalising and splitting into words is left to the tokenizer file's own
    rules; special tokens standing in a text count as one token, as the
    tokenizers library has it by default.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.tokens = set(model["vocab"])
        self.starts = {token[:n] for token in self.tokens for n in range(len(token) + 1)}
        self.merged = {left + right: (rank, left, right) for (left, right), rank in self.ranks.items()}
        rank_of = lambda token: self.merged.get(token, (-1,))[0]
        #: Whether each token has one merge, later than those of its parts, so that merges can be undone in order.
        self.ordered = len(self.merged) == len(self.ranks) and all(rank > max(rank_of(a), rank_of(b)) for rank, a, b in self.merged.values())
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.fits: dict[tuple[str, str], bool] = {}
        self.steps: dict[str, tuple] = {}
        self.words: dict[bytes, int] = {}
        self.pieces: dict[str, tuple] = {}

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end):
            inner = token[: -len(self.end)]
            return [*inner[:-1], inner[-1] + self.end]
        return list(token)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Encode the two tokens' text together and see whether they come out again."""
        parts = self._symbols(left) + self._symbols(right)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 40), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [left, right]

    def _never_meet(self, left: str, right: str) -> bool:
        """The same by undoing the merges next to the border, latest first: at no time may one across it have come before the next."""
        limit, single = 1 << 40, (-1, "", "")
        while self.ranks.get((left, right), limit) >= limit:
            (of_left, _, end), (of_right, start, _) = self.merged.get(left, single), self.merged.get(right, single)
            if of_left == of_right == -1:
                return True
            if of_left > of_right:
                left, limit = end, of_left
            else:  # of equal merges the one further left comes first
                right, limit = start, of_right + 1
        return False

    def _follows(self, left: str | None, right: str) -> bool:
        """Whether the two tokens stay as they are when their text is encoded together."""
        if left is None:
            return False
        if len(self.fits) >= KEPT:
            self.fits.clear()
        found = self.fits[left, right] = (self._never_meet if self.ordered else self._stay_apart)(left, right)
        return found

    def _step(self, text: str) -> tuple[str, list[tuple[str, int]], list[tuple[str, int]]]:
        """The longest end of the text that starts a token, and the tokens that end the text, longest first: within a word and at its end."""
        ends = [text[i:] for i in range(len(text) + 1) if text[i:] in self.starts]
        if len(self.steps) >= KEPT:
            self.steps.clear()
        found = self.steps[text] = ends[0], *([(e + suffix, len(e)) for e in ends if e and e + suffix in self.tokens] for suffix in ("", self.end))
        return found

    def _last(self, tokens: list[tuple[str, int]], end: int, last: list[str | None]) -> tuple[str | None, int]:
        """The one of the tokens that can end the encoding of a word's first ``end`` characters, and where it starts."""
        follows = self.fits.get
        for token, size in tokens:
            start = end - size
            if not start or (ok if (ok := follows((last[start], token))) is not None else self._follows(last[start], token)):
                return token, start
        return None, end - 1  # not in the vocabulary: the library leaves it out

    def _encoded(self, piece: str) -> tuple[list[str | None], list[int], int]:
        """Last token and token count of every prefix while the word goes on, and the count of the whole word."""
        found = self.pieces.get(piece)
        if found is None:
            last, inner, state, final = [""], [0], "", []
            for end, character in enumerate(piece, 1):
                state, tokens, final = self.steps.get(state + character) or self._step(state + character)
                if end < len(piece) or not self.end:
                    token, start = self._last(tokens, end, last)
                    last.append(token)
                    inner.append(inner[start] + (token is not None))
            if self.end:
                token, start = self._last(final, len(piece), last)
                total = inner[start] + (token is not None)
            else:
                total = inner[-1]
            if len(self.pieces) >= KEPT:
                self.pieces.clear()
            found = self.pieces[piece] = last, inner, total
        return found

    def prefix_counts(self, piece: str) -> list[int]:
        """Tokens of every prefix of a piece, each taken as a whole word; the last is the piece itself."""
        last, inner, total = self._encoded(piece)
        counts, state = [], ""
        for end, character in enumerate(piece[:-1], 1):
            state, _, final = self._step(state + character)
            token, start = self._last(final, end, last)
            counts.append(inner[start] + (token is not None))
        return [*counts, total]

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _count_word(self, word: str) -> int:
        total = 0
        for k, part in enumerate(self.special.split(word) if self.special else [word]):
            if k % 2:
                total += 1
            elif part:
                total += sum(self._encoded(piece)[2] for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self._normal(part)))
        return total

    def _count_words(self, words: list[str]) -> list[int]:
        """Tokens of each word; those without special tokens or white space of other kinds are split into pieces together."""
        plain = [i for i, w in enumerate(words) if len(w.split()) == 1 and not (self.special and self.special.search(w))]
        normal = self._normal(" ".join([words[i] for i in plain]))
        ends = np.cumsum([len(w) + 1 for w in normal.split(" ")])
        if len(ends) != len(plain):
            return [self._count_word(w) for w in words]
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        owner = np.searchsorted(ends, [start for _, (start, _) in pieces], side="right")
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.bincount(owner, [self._encoded(piece)[2] for piece, _ in pieces], len(plain))
        for i in set(range(len(words))).difference(plain):
            counts[i] = self._count_word(words[i])
        return counts.tolist()

    def word_counts(self, text: str | None) -> list[int]:
        """Tokens of each word of the text."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > KEPT:
            self.words.clear()
            new = set(words)
        if new:
            self.words.update(zip(new, self._count_words([w.decode("utf-8", "replace") for w in new])))
        return [self.words[w] for w in words]

    def count(self, text: str | None, budget: int | None = None) -> tuple[int, int]:
        """Tokens of the text, and how many of its leading words fit the budget."""
        counts = self.word_counts(text)
        total = sum(counts)
        if budget is None or total <= budget:
            return total, len(counts)
        return total, int(np.searchsorted(np.cumsum(counts), budget, side="right"))


@cache
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(documents: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Add ``n_tokens`` of each whole text and ``n_words_within``, the leading words that fit the budget.

    ``tokenizer_path`` is a tokenizers file that every executor can open at
    that path.  No begin, end or padding tokens are added.  Null counts as
    empty: no tokens, no words.  Columns of these names are replaced.
    """

    @F.pandas_udf("n_tokens long, n_words_within long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer_path)
        for texts in batches:
            yield pd.DataFrame([counter.count(t, budget) for t in texts], columns=["n_tokens", "n_words_within"], dtype="int64")

    others = [c for c in documents.columns if c not in ("n_tokens", "n_words_within")]
    both = documents.select(*others, counts("text").alias("token_counts_of_text"))
    return both.select(*others, "token_counts_of_text.*")


def running_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``running_tokens``: for each word of the text, the tokens up to its end.

    Stored once, the array answers every budget and every cut through
    ``words_within`` and ``tokens_of_first`` without encoding a text again.
    Texts and tokenizer are as in ``count_tokens``; a text without words has
    an empty array.
    """

    @F.pandas_udf("array<long>")
    def running(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([np.cumsum(counter.word_counts(t), dtype=np.int64) for t in texts], dtype=object)

    return documents.withColumn("running_tokens", running("text"))


def words_within(running: Column, budget: Column | int) -> Column:
    """How many leading words of a text fit the budget, from its running token counts."""
    return F.size(F.filter(running, lambda tokens: tokens <= budget))


def tokens_of_first(running: Column, n_words: Column | int) -> Column:
    """Tokens of the first words of a text, or of the whole text if it has fewer, from its running token counts."""
    last = F.least(F.lit(n_words), F.size(running))
    return F.when(last > 0, F.get(running, last - 1)).otherwise(0)
