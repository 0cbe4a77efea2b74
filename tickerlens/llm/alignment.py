"""Alignment of the tokens that two tokenizers cut the same texts into.

Both token lists are turned into lists of the byte offsets at which tokens
end.  The shorter list is searched in the longer by galloping: from where an
offset is likely to lie, steps that double in length find a range that holds
it, and halving finds its place there.  Offsets in both lists cut the text into
groups of tokens, and the differences of successive places tell which tokens
overlap.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlens.llm.tables import stored

FREQUENT = 1 << 20      # token pairs whose counts every task holds; rarer ones are joined
CHUNK = 1 << 19         # characters that are aligned together
LONG_BLANK = 10_000     # white space of this length is left to the slower of two equal encoders

#: How byte-level vocabularies split a text into words before they look for tokens.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: a printable one itself, the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """A byte-level tokenizer of the tokenizers library.

    Where the merges stand in the order of their ids, as they do in files made
    by training, a faster library gives the same tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        of = byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = [b""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in added else bytes(of[c] for c in token)
        ids = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        before = spec["pre_tokenizer"] or {}
        plain = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                 and not spec["normalizer"] and ids == sorted(ids) and not spec["model"].get("ignore_merges"))
        ranks = {self.bytes[i]: i for token, i in vocabulary.items() if token not in added}
        self.fast = tiktoken.Encoding("same", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}) if plain else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a space and each text."""
        return [self._slow(" " + t) if self.fast is None or _long_blank(t) else self.fast.encode_ordinary(" " + t) for t in texts]

    def _slow(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _long_blank(text: str) -> bool:
    """Whether any stretch of ``LONG_BLANK`` characters is all white space, looked for where such a stretch must pass."""
    half = LONG_BLANK // 2
    return any(text[at : at + half].isspace() for at in range(0, len(text) - half + 1, half))


class PieceTokens:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                      else b"" if self.model.is_control(i) or self.model.is_unknown(i)
                      else self.model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@cache
def load_tokens(path: str) -> ByteLevelTokens | PieceTokens:
    return PieceTokens(path) if path.endswith(".model") else ByteLevelTokens(path)


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many values of the sorted list ``long`` lie below each value of ``short``.

    ``start`` is where to begin looking for each.  No value of ``short`` may
    exceed the last of ``long``.
    """
    ahead = long[start] < short
    low, high = np.where(ahead, start + 1, 0), np.where(ahead, len(long) - 1, start)
    going, step = np.flatnonzero(low < high), 1
    while len(going):
        value, forward = short[going], ahead[going]
        probe = np.clip(start[going] + np.where(forward, step, -step), 0, len(long) - 1)
        less = long[probe] < value
        low[going[less]] = probe[less] + 1
        high[going[~less]] = probe[~less]
        going = going[(less == forward) & (low[going] < high[going])]
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) >> 1
        less = long[middle] < short[going]
        low[going[less]] = middle[less] + 1
        high[going[~less]] = middle[~less]
        going = going[low[going] < high[going]]
    return low


class Aligned:
    """Token lists of several texts, the shorter side of each searched in the longer.

    ``short`` and ``long`` hold the ids of all texts in a row, ``short_counts``
    and ``long_counts`` how many each text has, and the sizes the bytes of
    each token.  Tokens of a text end at the same byte on both sides.
    """

    def __init__(self, short_counts: np.ndarray, short_sizes: np.ndarray, long_counts: np.ndarray, long_sizes: np.ndarray):
        ends, others = np.cumsum(short_sizes), np.cumsum(long_sizes)
        self.text = np.repeat(np.arange(len(short_counts)), short_counts)
        first, other_first = np.cumsum(short_counts) - short_counts, np.cumsum(long_counts) - long_counts
        within = np.arange(len(ends)) - first[self.text]
        likely = other_first[self.text] + within * long_counts[self.text] // np.maximum(short_counts[self.text], 1)
        place = gallop(ends, others, likely)
        self.common = others[place] == ends if len(ends) else np.zeros(0, bool)  # the token closes a group
        self.other_common = np.zeros(len(others), bool)
        self.other_common[place[self.common]] = True
        from_ = np.concatenate([[0], (place + self.common)[:-1]])[: len(place)]
        many = place - from_ + 1
        self.linked = np.repeat(np.arange(len(place)), many)
        self.other_linked = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(from_, many)


def _written(ids: np.ndarray, closes: np.ndarray, names: np.ndarray, other_closes: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each token as text with what follows it, and its place among the tokens of both sides."""
    group = np.cumsum(closes) - closes
    starts = np.concatenate([[0], np.flatnonzero(other_closes) + 1])
    return names[2 * ids + closes], np.arange(len(ids)) + starts[group + (not first)]


def _names(size: int, closing: str) -> np.ndarray:
    return np.array([f"{i}{end}" for i in range(size) for end in (",", closing)], object)


class Aligner:
    """Aligns the tokens of two tokenizers, A and B."""

    def __init__(self, path_a: str, path_b: str):
        self.tokens = load_tokens(path_a), load_tokens(path_b)
        self.sizes = [np.array([len(b) for b in t.bytes]) for t in self.tokens]
        self.names = _names(len(self.sizes[0]), "|"), _names(len(self.sizes[1]), ";")

    def _encode(self, texts: list[str | None]) -> list[list[list[int]]]:
        """Ids of both sides; none for a text that is null or empty or that a side does not spell byte by byte."""
        held = [i for i, t in enumerate(texts) if t]
        sides = [t.encode([texts[i] for i in held]) for t in self.tokens]
        out = [[[] for _ in texts] for _ in sides]
        for k, i in enumerate(held):
            spelled = (" " + texts[i]).encode()
            if all(b"".join(map(t.bytes.__getitem__, side[k])) == spelled for t, side in zip(self.tokens, sides)):
                for o, side in zip(out, sides):
                    o[i] = side[k]
        return out

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Counts per text (A tokens, B tokens, groups, links); text, pair code and number of its distinct linked pairs; its groups as text."""
        lists = self._encode(texts)
        counts = np.array([[len(ids) for ids in side] for side in lists], np.int64).reshape(2, len(texts))
        totals = np.zeros((len(texts), 4), np.int64)
        totals[:, :2] = counts.T
        groups, pairs = [""] * len(texts), []
        for a_short in (True, False):
            rows = np.flatnonzero(((counts[0] <= counts[1]) == a_short) & (counts[0] > 0))
            if not len(rows):
                continue
            ids = [np.fromiter(chain.from_iterable(side[i] for i in rows), np.int64) for side in lists]
            s, o = (0, 1) if a_short else (1, 0)
            found = Aligned(counts[s][rows], self.sizes[s][ids[s]], counts[o][rows], self.sizes[o][ids[o]])
            closes = (found.common, found.other_common) if a_short else (found.other_common, found.common)
            linked = (found.linked, found.other_linked) if a_short else (found.other_linked, found.linked)
            text = found.text[found.linked]
            totals[rows, 2] = np.bincount(found.text[found.common], minlength=len(rows))
            totals[rows, 3] = np.bincount(text, minlength=len(rows))
            code = ids[0][linked[0]] * len(self.sizes[1]) + ids[1][linked[1]]
            pairs.append(rows[text] * (len(self.sizes[0]) * len(self.sizes[1])) + code)
            line = np.empty(len(ids[0]) + len(ids[1]), object)
            for k in (0, 1):
                words, places = _written(ids[k], closes[k], self.names[k], closes[1 - k], k == 0)
                line[places] = words
            ends = np.cumsum(counts[:, rows].sum(0)).tolist()
            line = line.tolist()
            for i, start, end in zip(rows.tolist(), [0, *ends], ends):
                groups[i] = "".join(line[start:end])[:-1]
        keys, many = np.unique(np.concatenate(pairs) if pairs else np.zeros(0, np.int64), return_counts=True)
        text, code = np.divmod(keys, len(self.sizes[0]) * len(self.sizes[1]))
        return totals, text, code, many, groups


@cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def _runs(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of whole texts with about ``CHUNK`` characters."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if len(texts):
        yield start, len(texts)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(documents: DataFrame, path_a: str, path_b: str, digest: bool = False) -> DataFrame:
    """How the tokens of tokenizers A and B meet in every document.

    ``documents`` has doc_id and text; the paths name tokenizers or
    sentencepiece files that every executor can open.  A text is encoded with
    a space before it, without special tokens.  Null and empty texts, and those
    that a tokenizer does not spell byte by byte, have no tokens.  Returns a
    row per row:

    * n_a, n_b: tokens of each side; n_groups: groups between common ends
    * n_links: pairs of an A and a B token that share bytes
    * n_best: links whose pair of ids is the most frequent of its B id in all
      documents, ties included; count_sum: the sum over links of how many
      links in all documents hold that pair
    * groups: ids per group as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the
      SHA-256 of that text; empty without tokens
    """
    names = ["row", "doc_id", *COUNTS, "groups", "pairs", "times"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, pairs array<long>, times array<long>"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for start, end in _runs(texts):
                totals, text, code, many, groups = aligner.align(texts[start:end])
                if digest:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                offsets = pa.array(np.searchsorted(text, np.arange(end - start + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (code, many)]
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, totals.T), pa.array(groups, pa.string()), *lists], names=names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    linked = stored(rows.mapInArrow(link, schema), "token-links")
    return _with_pair_counts(linked, len(load_tokens(path_b).bytes))


def pair_counts(linked: DataFrame, size_b: int) -> DataFrame:
    """pair, n and best: how many links hold each pair of ids, and whether no other pair with its B id has more."""
    counts = (linked.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
              .agg(F.sum("p.times").alias("n")))
    same_b = Window.partitionBy(F.col("pair") % size_b)  # at most one row per A id
    return counts.select("pair", "n", (F.col("n") == F.max("n").over(same_b)).alias("best"))


def _with_pair_counts(linked: DataFrame, size_b: int, frequent: int = FREQUENT) -> DataFrame:
    """Add n_best and count_sum.  Tasks look up the ``frequent`` most frequent pairs at most; the rest is joined."""
    spark = linked.sparkSession
    counts = stored(pair_counts(linked, size_b), "token-pairs")
    level = F.floor(F.log2("n")).cast("int")
    least, held = 64, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > frequent:
            break
        least = row.level
    known = counts.where(level >= least).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64), known["best"].to_numpy(bool)))
    plain = [c for c in linked.columns if c not in ("pairs", "times")]
    fields = {f.name: f.dataType.simpleString() for f in linked.schema.fields}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            codes, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("pairs", "times"))
            sizes = np.diff(batch.column("pairs").offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.minimum(np.searchsorted(pair, codes), max(len(pair) - 1, 0))
            hit = pair[at] == codes if len(pair) else np.zeros(len(codes), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row[hit], times[hit] * best[at[hit]])
            np.add.at(sums[1], row[hit], times[hit] * n[at[hit]])
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~hit], minlength=batch.num_rows))]), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(v[~hit])) for v in (codes, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in plain), *map(pa.array, sums), *rest], names=[*plain, "n_best", "count_sum", "pairs", "times"])

    schema = ", ".join([*(f"{c} {fields[c]}" for c in plain), "n_best long", "count_sum long", "pairs array<long>", "times array<long>"])
    out = linked.mapInArrow(look_up, schema)
    wanted = ["doc_id", *COUNTS, "n_best", "count_sum", "groups"]
    if least == 0 or held <= frequent:
        return out.select(*wanted)
    out = stored(out, "token-counts")
    rare = (out.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), "p.times")
            .join(counts.where(level < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    both = out.join(rare, "row", "left")
    return both.select("doc_id", *COUNTS, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                       (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups")
