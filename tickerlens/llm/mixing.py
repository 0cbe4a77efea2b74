"""Sampling rates for documents that mix domains to target weights.

A document rarely belongs to one domain alone.  A classifier trained on a
labelled table gives each document a probability per domain, its tokens count
towards every domain by that share, and the rates are the nonnegative ones,
nearest to one, whose expected tokens per domain meet the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.tables import drawn_labels, free_name, stored
from tickerlens.llm.words import BETWEEN_LETTERS, Words, in_chunks

BUCKETS = 1 << 16
MAX_ROWS = 5000         # labelled texts to train on
PIECE = 32_000          # characters; longer labelled texts are learnt from as one piece, drawn from the whole text
NEAR = 1e-4             # descent ends when no domain misses its target by more than this share of all tokens
STILL = 1e-5            # or when a step changes the rates by less, which is where nonnegative rates come no nearer
STEPS = 40              # bound for targets that cannot be met; others take a few


class DomainModel:
    """Multinomial logistic regression over hashed words, each counted by its share of the text."""

    def __init__(self, texts: list[str], domains: list[str], epochs: int = 30, seed: int = 3):
        self.domains = sorted(set(domains))
        truth = np.searchsorted(self.domains, domains)
        rows = [self._rows(run) for _, run in in_chunks(t.lower() for t in texts)]
        shift = np.cumsum([0] + [r[3] for r in rows])
        text = np.concatenate([r[0] + s for r, s in zip(rows, shift)]) if rows else np.zeros(0, int)
        bucket, share = (np.concatenate([r[k] for r in rows]) if rows else np.zeros(0) for k in (1, 2))
        self.weights = np.zeros((BUCKETS, len(self.domains)), np.float32)
        self.bias = np.log(np.bincount(truth, minlength=len(self.domains)) / max(len(truth), 1) + 1e-9).astype(np.float32)
        rng, order = np.random.default_rng(seed), np.searchsorted(text, np.arange(len(texts) + 1))
        squares = np.full_like(self.weights, 1e-4)
        for _ in range(epochs if len(self.domains) > 1 else 0):
            for part in np.array_split(rng.permutation(len(texts)), -(-len(texts) // 256)):
                many = order[part + 1] - order[part]
                at = np.repeat(order[part] - np.cumsum(many) + many, many) + np.arange(many.sum())
                owner = np.repeat(np.arange(len(part)), many)
                wrong = self._posterior(owner, bucket[at], share[at], len(part))
                wrong[np.arange(len(part)), truth[part]] -= 1
                seen, which = np.unique(bucket[at], return_inverse=True)
                slope = np.zeros((len(seen), len(self.domains)), np.float32)
                np.add.at(slope, which, wrong[owner] * share[at][:, None])
                squares[seen] += slope**2
                self.weights[seen] -= 0.5 * slope / np.sqrt(squares[seen])
                self.bias -= 0.05 * wrong.mean(0)

    @staticmethod
    def _rows(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, np.ndarray]:
        """Text, bucket and weight of each distinct word of each text; number of texts; words per text."""
        words = Words(run, BETWEEN_LETTERS)
        text = words.text_of(np.arange(len(words.hashes)))
        pairs, times = np.unique(text * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
        text, bucket = np.divmod(pairs, BUCKETS)
        squares = np.bincount(text, times.astype(float) ** 2, len(run))
        return text, bucket, (times / np.sqrt(squares[text])).astype(np.float32), len(run), words.counts()

    def _posterior(self, text: np.ndarray, bucket: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
        level = np.stack([np.bincount(text, self.weights[bucket, k] * share, n) for k in range(len(self.domains))], 1) + self.bias
        level = np.exp(level - level.max(1, keepdims=True))
        return level / level.sum(1, keepdims=True)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Domain probabilities and number of words of whole texts; a text without words gets the domains' shares."""
        out, counts = np.zeros((len(texts), len(self.domains))), np.zeros(len(texts), np.int64)
        for at, run in in_chunks(None if t is None else t.lower() for t in texts):
            text, bucket, share, n, words = self._rows(run)
            out[at : at + n], counts[at : at + n] = self._posterior(text, bucket, share, n), words
        return out, counts


def train_domains(documents: DataFrame, labels: DataFrame) -> DomainModel:
    """Train on ``documents`` (doc_id, text) and ``labels`` (doc_id, domain).

    Rows with a null among these are left out.  At most ``MAX_ROWS`` labels
    count.  A text of more than ``PIECE`` characters is one example like any
    other, so a piece of it is enough; a hash says where it starts.
    """
    known = labels.where("domain is not null").select("doc_id", F.col("domain").cast("string").alias("domain"))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1).cast("int")
    texts = documents.where("text is not null").select("doc_id", F.substring("text", start + 1, F.lit(PIECE)).alias("text"))
    rows = texts.join(drawn_labels(known, MAX_ROWS), "doc_id").select("text", "domain").toPandas().sort_values(["text", "domain"])
    return DomainModel(rows["text"].tolist(), rows["domain"].tolist())


def _rates(posterior: np.ndarray, pulls: list[np.ndarray]) -> np.ndarray:
    """Replay the projected steps, from rate one, for documents with the given domain probabilities."""
    rate = np.ones(len(posterior))
    for pull in pulls:
        rate = np.maximum(rate - posterior @ pull, 0)
    return rate


def _matrix(posterior: pd.Series, width: int) -> np.ndarray:
    return np.stack(posterior.to_numpy()) if len(posterior) else np.zeros((0, width))


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float], steps: int = STEPS) -> list[np.ndarray]:
    """The steps of projected gradient descent, each a pull per domain, until the targets are met or cannot be met better.

    ``members`` has tokens and posterior.  Minimises the squared distance
    between expected and wanted tokens per domain.  The gradient is taken per
    token, so that documents of equal membership get equal rates whatever
    their length, and scaled by the inverse of the domains' overlap among the
    documents still in use, so that a few steps suffice for targets that can
    be met.  A step sums one small vector over all documents; since rates
    follow from the steps, none need be stored.
    """
    weight = np.array([targets.get(d, 0.0) for d in domains])
    width, pulls = len(domains), []
    if not width or weight.sum() <= 0:
        return []

    def sums() -> tuple[np.ndarray, float, np.ndarray]:
        """Expected tokens per domain, how far the last step moved the rates, and the overlap."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(width + 1 + width * width)
            for batch in batches:
                posterior, tokens = _matrix(batch["posterior"], width), batch["tokens"].to_numpy(float)
                before = _rates(posterior, pulls[:-1])
                after = np.maximum(before - posterior @ pulls[-1], 0) if pulls else before
                overlap = posterior.T @ (posterior * (tokens * (after > 0))[:, None])
                total += np.concatenate([posterior.T @ (after * tokens), [np.abs(after - before) @ tokens], overlap.ravel()])
            yield pd.DataFrame({"k": np.arange(len(total)), "value": total})

        out = np.zeros(width + 1 + width * width)
        for row in members.mapInPandas(add, "k int, value double").groupBy("k").agg(F.sum("value").alias("value")).collect():
            out[row.k] = row.value
        return out[:width], out[width], out[width + 1 :].reshape(width, width)

    scale, before, everything = 1.0, np.inf, 0.0
    for _ in range(steps):
        expected, moved, overlap = sums()
        everything = everything or overlap.sum()  # all rates are one at first, and a document's probabilities add up to one
        miss = expected - weight / weight.sum() * everything
        size = np.abs(miss).max(initial=0)
        if size <= NEAR * everything or (pulls and moved <= STILL * everything):
            break
        scale, before = scale / 2 if size > before else min(2 * scale, 1.0), size
        pulls.append(scale * np.linalg.solve(overlap + 1e-5 * everything / width * np.eye(width), miss))
    return pulls


def domain_totals(mixed: DataFrame, targets: dict[str, float]) -> DataFrame:
    """How near a mix comes to its targets: domain, expected tokens, their share, and the wanted share."""
    wanted = F.create_map(*[F.lit(x) for d, w in targets.items() for x in (d, w / sum(targets.values()))])
    totals = mixed.select("rate", "n_tokens", F.explode("domains").alias("domain", "part")).groupBy("domain").agg(F.sum(F.col("rate") * F.col("n_tokens") * F.col("part")).alias("tokens"))
    everything = totals.agg(F.sum("tokens").alias("all_tokens"))  # one row; domains are few
    return totals.join(F.broadcast(everything)).select("domain", "tokens", (F.col("tokens") / F.col("all_tokens")).alias("share"), F.coalesce(wanted[F.col("domain")], F.lit(0.0)).alias("wanted"))


def mix_domains(documents: DataFrame, model: DomainModel, targets: dict[str, float], keep: list[str] | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, domain probabilities (domains) and its sampling rate (rate).

    With ``keep``, these columns of ``documents`` are returned in place of
    doc_id; an added column whose name is among them gets an underscore.

    ``targets`` gives each domain's wanted share of the expected tokens, whose
    total stays that of the input; a domain without a target is wanted
    nowhere, and a target without labelled rows is left out.  ``domains`` maps
    each domain to its probability.  Tokens are runs of letters and digits.
    Rate 2 means twice on average, rate 0 never.  Since every text has some
    probability of every domain, a target near 0 costs other domains texts;
    ``domain_totals`` tells how near the mix comes.  Empty and null texts have no
    tokens; their probabilities are the domains' shares of the labelled rows.
    Every rate is 1 if there are no labelled rows or no wanted domain.
    """
    width = len(model.domains)

    @F.pandas_udf("tokens long, posterior array<double>")
    def membership(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            posterior, counts = model.read(texts.tolist())
            yield pd.DataFrame({"tokens": counts, "posterior": list(posterior)})

    keep = keep or ["doc_id"]
    kept = documents.select(*keep)
    both = documents.select(F.struct(*keep).alias("kept"), membership("text").alias("m")).select("kept", "m.*")
    members = stored(both, "membership")
    pulls = fit_rates(members.select("tokens", "posterior"), model.domains, targets)

    @F.pandas_udf("double")
    def rates(posterior: pd.Series) -> pd.Series:
        return pd.Series(_rates(_matrix(posterior, width), pulls))

    names = F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    return members.select("kept.*", F.col("tokens").alias(free_name(kept, "n_tokens")), F.map_from_arrays(names, "posterior").alias(free_name(kept, "domains")),
                          rates("posterior").alias(free_name(kept, "rate")))
