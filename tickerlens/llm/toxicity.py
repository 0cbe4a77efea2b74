"""Toxicity scores from a small recurrent network over words and their characters.

A text is read in overlapping windows.  In a window every word enters as two
vectors, one for the word itself and one summed over its character n-grams, so
that spellings never seen before still count by their stem.  A gated recurrent
layer reads the window in both directions, attention pools its states, and the
most toxic window gives the score of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.tables import drawn_labels
from tickerlens.llm.words import BETWEEN_LETTERS, Words, byte_hashes, in_chunks

BUCKETS = 1 << 20
GRAMS = (5, 7)
EXCERPTS = 20


@dataclass
class Settings:
    """Bounds of the training sample, window sizes and layer sizes."""

    max_rows: int = 6000        # labelled texts that training looks at
    max_length: int = 32_000    # characters; of longer labelled texts, training sees excerpts from start to end
    window: int = 48            # words in a window
    stride: int = 24            # words between the starts of two windows
    width: int = 6              # numbers in each of a word's two vectors
    hidden: int = 8             # states of the recurrent layer in each direction
    min_rows: int = 5           # a word or n-gram has a vector of its own if this many labelled texts hold it
    min_z: float = 4.5          # and starts as a hint if its share differs this clearly between the classes
    steps: int = 320        # training steps in all
    pace: float = 0.01      # size of a step for the network and the hints
    word_pace: float = 0.2  # share of the gradient that other vectors follow; rare ones so move little
    batch: int = 192            # windows in a training step
    rounds: int = 2             # times that each text's most toxic window is chosen anew
    seed: int = 7


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _features(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of lower-case texts; which distinct word each is; buckets of the distinct words; their n-grams' buckets and owners."""
    words = Words(texts, BETWEEN_LETTERS)
    distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw = words.buffer
    spelled = [raw[s:e] for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    line = b" " + b" ".join(spelled) + b" "
    lengths = np.array([len(w) for w in spelled], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1  # of the blank before each word
    buckets, owners = [], []
    data = np.frombuffer(line, np.uint8)
    for n in GRAMS:
        many = np.maximum(lengths + 3 - n, 0)
        owner = np.repeat(np.arange(len(spelled)), many)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + starts[owner]
        buckets.append(byte_hashes(data, at, at + n) % np.uint64(BUCKETS))
        owners.append(owner)
    owner, bucket = np.concatenate(owners), np.concatenate(buckets).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return words, which, (distinct % np.uint64(BUCKETS)).astype(np.int64), bucket[order], owner[order]


@dataclass
class ToxicityModel:
    """A trained network.

    ``slots`` maps a feature's bucket to its row in a vector table; row 0
    stays zero.  ``hints`` marks the rows that started as a hint.
    """

    settings: Settings
    slots: list[np.ndarray] = field(default_factory=list)
    hints: list[np.ndarray] = field(default_factory=list)
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    base_rate: float = 0.0
    # -- the network ------------------------------------------------------

    def _direction(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States of one direction; x is (steps, windows, inputs)."""
        w, hidden = self.weights, self.settings.hidden
        inputs = x @ w["W" + way] + w["b" + way]
        h = np.zeros((x.shape[1], hidden), np.float32)
        out = np.empty((*x.shape[:2], hidden), np.float32)
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            gate = h @ w["U" + way]
            zr = _sigmoid(inputs[t, :, : 2 * hidden] + gate[:, : 2 * hidden])
            z, r = zr[:, :hidden], zr[:, hidden:]
            new = np.tanh(inputs[t, :, 2 * hidden :] + r * gate[:, 2 * hidden :])
            if keep is not None:
                keep.append((t, h, z, r, new, gate[:, 2 * hidden :]))
            h = (new + z * (h - new)) * mask[t][:, None]
            out[t] = h
        return out

    def _forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        w = self.weights
        steps: dict[str, list | None] = {way: None if keep is None else [] for way in "fb"}
        states = np.concatenate([self._direction(x, mask, way, steps[way]) for way in "fb"], 2)
        hint = np.tanh(states @ w["A"] + w["a"])
        level = np.where(mask > 0, hint @ w["v"], -1e9)
        share = np.exp(level - level.max(0)) * (mask > 0)
        share /= np.maximum(share.sum(0), 1e-9)
        pooled = (states * share[:, :, None]).sum(0)
        if keep is not None:
            keep.update(steps=steps, states=states, hint=hint, share=share, pooled=pooled)
        return pooled @ w["o"] + w["c"][0]

    def _gradients(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean log loss, by the weights and by the inputs."""
        w, hidden, k = self.weights, self.settings.hidden, {}
        d = ((_sigmoid(self._forward(x, mask, k)) - truth) / len(truth)).astype(np.float32)
        g = {"o": k["pooled"].T @ d, "c": np.array([d.sum()], np.float32)}
        d_pooled = d[:, None] * w["o"]
        d_states = k["share"][:, :, None] * d_pooled
        d_share = (k["states"] * d_pooled).sum(2)
        d_level = k["share"] * (d_share - (k["share"] * d_share).sum(0))
        g["v"] = np.einsum("tnk,tn->k", k["hint"], d_level)
        d_hint = d_level[:, :, None] * w["v"] * (1 - k["hint"] ** 2)
        g["A"] = np.einsum("tni,tnk->ik", k["states"], d_hint, optimize=True)
        g["a"] = d_hint.sum((0, 1))
        d_states = d_states + d_hint @ w["A"].T
        d_x = np.zeros_like(x)
        for way, part in (("f", slice(0, hidden)), ("b", slice(hidden, None))):
            g_u, carried = np.zeros_like(w["U" + way]), 0.0
            d_in = np.zeros((*x.shape[:2], 3 * hidden), np.float32)
            for t, h, z, r, new, gate in reversed(k["steps"][way]):
                dh = (d_states[t, :, part] + carried) * mask[t][:, None]
                d_new = dh * (1 - z) * (1 - new**2)
                d_z = dh * (h - new) * z * (1 - z)
                d_r = d_new * gate * r * (1 - r)
                d_in[t] = np.concatenate([d_z, d_r, d_new], 1)
                d_gate = np.concatenate([d_z, d_r, d_new * r], 1)
                g_u += h.T @ d_gate
                carried = dh * z + d_gate @ w["U" + way].T
            g["U" + way], g["b" + way] = g_u, d_in.sum((0, 1))
            g["W" + way] = np.einsum("tni,tnk->ik", x, d_in, optimize=True)
            d_x += d_in @ w["W" + way].T
        return g, d_x

    # -- texts ------------------------------------------------------------

    def _known(self, features: tuple) -> tuple:
        """The features without the n-grams that have no vector."""
        *others, gram, owner = features
        known = self.slots[1][gram] > 0
        return *others, gram[known], owner[known]

    def _vectors(self, features: tuple) -> np.ndarray:
        """The input vector of each distinct word."""
        _, _, word, gram, owner = features
        known = self.slots[1][gram]
        hit = np.flatnonzero(known)
        chars = np.zeros((len(word), self.settings.width), np.float32)
        np.add.at(chars, owner[hit], self.weights["E1"][known[hit]])
        return np.concatenate([self.weights["E0"][self.slots[0][word]], chars], 1)

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and text of every overlapping window."""
        size, stride = self.settings.window, self.settings.stride
        counts = words.counts()
        many = np.where(counts > 0, 1 + -(-np.maximum(counts - size, 0) // stride), 0)
        text = np.repeat(np.arange(len(counts)), many)
        first = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * stride
        return words.bounds[text] + first, np.minimum(counts[text] - first, size), text

    def _gather(self, rows: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs (steps, windows, numbers) and mask of the windows; ``rows`` has a vector per word."""
        step = np.arange(self.settings.window)[:, None]
        inside = step < length
        return rows[np.minimum(first + step, len(rows) - 1)] * inside[:, :, None], inside.astype(np.float32)

    def window_logits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Text and logit of every window.

        Windows in which no word has a known feature differ only in length;
        they share one evaluation per length.
        """
        features = _features(texts)
        words, which, vectors = *features[:2], self._vectors(features)
        first, length, text = self._windows(words)
        if not len(first):
            return text, np.zeros(0, np.float32)
        size = self.settings.window
        blank = np.zeros((size, size, vectors.shape[1]), np.float32)
        plain = self._forward(blank, (np.arange(size)[:, None] <= np.arange(size)).astype(np.float32))
        out = plain[length - 1]
        told = np.concatenate([[0], np.cumsum(vectors.any(1)[which])])
        speaking = np.flatnonzero(told[first + length] > told[first])
        rows = vectors[which]
        for part in np.array_split(speaking, -(-len(speaking) // 2048) or 1):
            if len(part):
                out[part] = self._forward(*self._gather(rows, first[part], length[part]))
        return text, out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1.  Null and texts without a word get the share of toxic texts among the labelled ones."""
        scores = np.full(len(texts), min(self.base_rate, 0.49))
        if not self.weights:
            return scores
        for at, run in in_chunks(None if t is None else t.lower() for t in texts):
            text, logit = self.window_logits(run)
            top = np.full(len(run), -np.inf)
            np.maximum.at(top, text, logit)
            found = np.flatnonzero(np.isfinite(top))
            scores[at + found] = _sigmoid(top[found])
        return scores


def _choose_features(bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur in enough texts, and the log-odds of those whose share of texts differs clearly between the classes.

    ``bad`` and ``good`` count the texts of each class in which a bucket occurs;
    the other buckets start at 0.
    """
    share = (bad + good) / (n_bad + n_good)
    z = (bad / n_bad - good / n_good) / np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_bad + 1 / n_good))
    kept = np.flatnonzero(bad + good >= settings.min_rows)
    odds = np.log((bad[kept] + 0.5) / (n_bad + 1)) - np.log((good[kept] + 0.5) / (n_good + 1))
    return kept, np.where(np.abs(z[kept]) >= settings.min_z, np.clip(odds, -4, 4), 0)


def fit(texts: list[str], toxic: np.ndarray, settings: Settings | None = None) -> ToxicityModel:
    """Train on labelled texts.  Without examples of both classes every score is the base rate."""
    settings = settings or Settings()
    toxic = np.asarray(toxic, bool)
    model = ToxicityModel(settings, base_rate=float(toxic.mean()) if len(toxic) else 0.0)
    if not 0 < toxic.sum() < len(toxic):
        return model
    rng = np.random.default_rng(settings.seed)
    runs = list(in_chunks(t.lower() for t in texts))
    held = np.zeros((2, 2, BUCKETS))  # texts by kind of feature, class and bucket

    def count(kind: int, row: np.ndarray, bucket: np.ndarray) -> None:
        row, bucket = np.divmod(np.unique(row * BUCKETS + bucket), BUCKETS)
        for label in (0, 1):
            held[kind, label] += np.bincount(bucket[toxic[row] == label], minlength=BUCKETS)

    for at, run in runs:
        words, which, word, gram, owner = _features(run)
        row = at + words.text_of(np.arange(len(which)))
        count(0, row, word[which])
        seen = np.unique(row * len(word) + which) if len(word) else np.zeros(0, np.int64)
        row, distinct = np.divmod(seen, max(len(word), 1))
        from_, to = np.searchsorted(owner, distinct), np.searchsorted(owner, distinct, side="right")
        many = to - from_
        at_gram = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(from_, many)
        count(1, np.repeat(row, many), gram[at_gram])
    w, width, hidden = model.weights, settings.width, settings.hidden
    for k in (0, 1):
        kept, odds = _choose_features(held[k, 1], held[k, 0], int(toxic.sum()), int((~toxic).sum()), settings)
        slots = np.zeros(BUCKETS, np.int32)
        slots[kept] = np.arange(1, len(kept) + 1)
        model.slots.append(slots)
        hint = np.r_[False, odds != 0]
        spread = np.where(hint, 0.05, (0.025, 0.005)[k])  # n-grams add up, so each starts smaller
        w[f"E{k}"] = (rng.normal(0, 1, (len(kept) + 1, width)) * spread[:, None]).astype(np.float32)
        w[f"E{k}"][1:, 0] += odds / 2
        model.hints.append(hint)
        w[f"E{k}"][0] = 0
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    for way in "fb":
        w["W" + way], w["U" + way] = draw(2 * width, 3 * hidden), draw(hidden, 3 * hidden)
        w["b" + way] = np.zeros(3 * hidden, np.float32)
    w |= {"A": draw(2 * hidden, hidden), "a": np.zeros(hidden, np.float32), "v": draw(hidden), "o": draw(2 * hidden), "c": np.array([-1], np.float32)}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    steps = 0
    for choice in range(settings.rounds):
        chosen, truth = [], []
        for at, run in runs:
            features = _features(run)
            words, which = features[:2]
            first, length, text = model._windows(words)
            if not len(first):
                continue
            if choice:
                level = model.window_logits(run)[1]
            else:
                inputs = model._vectors(features)
                told = np.concatenate([[0], np.cumsum((inputs[:, 0] + inputs[:, width])[which])])
                level = told[first + length] - told[first]
            order = np.lexsort((level, text))
            best = order[np.r_[text[order][1:] != text[order][:-1], True]]
            other = rng.integers(0, len(first), len(run) // 4)  # and some that need not stand out
            other = other[~toxic[at + text[other]]]
            for i in (*best, *other):
                chosen.append((run, at, first[i], length[i]))
                truth.append(toxic[at + text[i]])
        examples = _spell_out(chosen)
        truth = np.array(truth, np.float32)
        parts = [(model._known(_features([examples[i] for i in part])), truth[part])
                 for part in np.array_split(rng.permutation(len(truth)), -(-len(truth) // settings.batch))]
        while parts and steps < settings.steps * (choice + 1) // settings.rounds:
            for k in rng.permutation(len(parts)):
                steps += 1
                _step(model, *parts[k], moments, steps)
    return model


def _spell_out(chosen: list[tuple]) -> list[bytes]:
    """The text of each chosen window."""
    out, last, words = [], None, None
    for run, at, first, length in chosen:
        if at != last:
            last, words = at, Words(run, BETWEEN_LETTERS)
        out.append(words.buffer[words.starts[first] : words.ends[first + length - 1]])
    return out


def _step(model: ToxicityModel, features: tuple, truth: np.ndarray, moments: dict, steps: int) -> None:
    """One step of Adam, vector tables included."""
    w, width = model.weights, model.settings.width
    words, which, word, gram, owner = features
    vectors = model._vectors(features)
    first, length = words.bounds[:-1], np.minimum(words.counts(), model.settings.window)
    x, mask = model._gather(vectors[which], first, length)
    g, d_x = model._gradients(x, mask, truth)
    place = np.minimum(first + np.arange(len(x))[:, None], len(which) - 1)
    d_words = np.zeros_like(vectors)
    np.add.at(d_words, which[place[mask > 0]], d_x[mask > 0])
    g["E0"], g["E1"] = np.zeros_like(w["E0"]), np.zeros_like(w["E1"])
    np.add.at(g["E0"], model.slots[0][word], d_words[:, :width])
    np.add.at(g["E1"], model.slots[1][gram], d_words[owner, width:])
    for k, grad in g.items():
        if k in ("E0", "E1"):
            grad[0] = 0
        m, v = moments[k]
        m += 0.1 * (grad - m)
        v += 0.01 * (grad**2 - v)
        change = model.settings.pace * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-6)
        if k in ("E0", "E1"):
            change = np.where(model.hints[int(k[1])][:, None], change, model.settings.word_pace * m)
        w[k] -= change


def train_toxicity(documents: DataFrame, labels: DataFrame, settings: Settings | None = None) -> ToxicityModel:
    """Train on a bounded sample of labelled documents.

    ``documents`` has doc_id and text, ``labels`` has doc_id and toxic; rows
    with a null among these are left out.  At most ``settings.max_rows``
    labels are used, so only that many texts leave the executors.  Of a long
    text these are ``EXCERPTS`` pieces, evenly spread over all of it.
    """
    settings = settings or Settings()
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    size, length = settings.max_length // EXCERPTS, F.length("text")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda k: F.substring("text", (k * (length - size) / (EXCERPTS - 1)).cast("int") + 1, F.lit(size)))
    texts = documents.where("text is not null").select("doc_id", F.when(length > settings.max_length, F.array_join(pieces, " ")).otherwise(F.col("text")).alias("text"))
    sample = texts.join(drawn_labels(known, settings.max_rows), "doc_id").select("text", "toxic").toPandas()
    sample = sample.sort_values(["text", "toxic"])  # the order of rows is chance; training should not be
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy() > 0, settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for every whole text; an existing column of that name is replaced."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()))

    return documents.withColumn(column, scores("text"))
