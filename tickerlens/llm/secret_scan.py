"""Secrets in texts: fixed rules, and a network that finds what the rules miss.

Every text is read once.  The rules mark what is surely a secret; every other
long run of key characters is kept as a candidate with the text around it.  A
small convolutional network over characters learns from all labelled
candidates which of them are secrets: tasks train it on a part each, and their
weights are averaged, several times over.  Its thresholds are set on all
candidates held back from training, so that it misses hardly any of those known.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.tables import stored

#: Rules by kind: the pattern, the group whose length counts, and its least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Kind of the spans that only the network finds.
LEARNED = "learned"
KINDS = [*RULES, LEARNED]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
BEFORE, INSIDE, AFTER = 24, 48, 8   # characters that the network sees before, of and after a candidate
SHAPES = [re.compile(r"[0-9]+"), re.compile(r"[0-9a-fA-F]+")]   # all others share a third shape

SPAN = "struct<kind: string, start: int, end: int>"
FOUND = "struct<start: int, end: int, before: string, held: string, after: string, secret: boolean>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every match of a rule, in code points; matches that are too short are dropped after matching."""
    out = []
    for kind, (pattern, group, least) in RULES.items():
        out += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return out


def candidates(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Every long run of key characters with its surroundings, labelled a secret if a rule matched any of it."""
    out = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        out.append({"start": start, "end": end, "before": text[max(0, start - BEFORE) : start], "held": m.group(), "after": text[end : end + AFTER],
                    "secret": any(s < end and start < e for _, s, e in spans)})
    return out


def find_candidates(documents: DataFrame) -> DataFrame:
    """doc_id, spans (by rule) and found (candidates) of every whole text; null counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            spans = [rule_spans(t) for t in texts]
            found = [candidates(t, s) for t, s in zip(texts, spans)]
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in some] for some in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPAN_TYPE), pa.array(found, FOUND_TYPE)], names=["doc_id", "spans", "found"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, spans array<{SPAN}>, found array<{FOUND}>")


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
FOUND_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("before", pa.string()), ("held", pa.string()), ("after", pa.string()), ("secret", pa.bool_())]))


@dataclass
class Settings:
    """Course of the training, sizes of the network, and the recall that thresholds must keep."""

    part: int = 8192            # windows that a task learns from at a time; there are as many parts as it takes
    rounds: int = 5             # times that the parts' weights are averaged, if there are several
    width: int = 6              # numbers per character
    reach: int = 5              # characters that a filter sees
    filters: int = 16
    steps: int = 300            # at least; more where it takes more to see every candidate in every round
    batch: int = 128
    recall: float = 0.99
    min_known: int = 20         # secrets of a shape that it takes to give the shape its own threshold
    seed: int = 7


CODES = 130     # 0 for nothing, 1 for any character beyond ASCII, then ASCII


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points + 2, 1).astype(np.int16)


def windows(before: str, held: str, after: str) -> list[np.ndarray]:
    """Character codes of overlapping windows over a candidate; those inside it count from ``CODES`` on."""
    before, after = before[-BEFORE:], after[:AFTER]
    line = np.concatenate([np.zeros(BEFORE - len(before), np.int16), _codes(before), _codes(held) + np.int16(CODES), _codes(after), np.zeros(AFTER, np.int16)])
    size = BEFORE + INSIDE + AFTER
    last = max(len(held) - INSIDE, 0)
    out = []
    for start in sorted({*range(0, last + 1, INSIDE // 2), last}):
        part = line[start : start + size]
        out.append(np.concatenate([part, np.zeros(size - len(part), np.int16)]))
    return out


def shape(held: str) -> int:
    return next((i for i, pattern in enumerate(SHAPES) if pattern.fullmatch(held)), len(SHAPES))


@dataclass
class SecretModel:
    """A trained network with its calibration; without weights it finds nothing."""

    settings: Settings
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    slope: float = 1.0
    shift: float = 0.0
    thresholds: list[float] = field(default_factory=lambda: [1.0] * (len(SHAPES) + 1))

    def _forward(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        w, reach = self.weights, self.settings.reach
        x = w["E"][codes]
        many = codes.shape[1] - reach + 1
        level = sum(x[:, k : k + many] @ w["W"][k] for k in range(reach)) + w["b"]
        active = np.maximum(level, 0)
        pooled = np.concatenate([active.max(1), active.mean(1)], 1)
        if keep is not None:
            keep.update(x=x, active=active, pooled=pooled)
        return pooled @ w["o"] + w["c"][0]

    def _gradients(self, codes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss by the weights."""
        w, reach, k = self.weights, self.settings.reach, {}
        d = (_sigmoid(self._forward(codes, k)) - truth) / len(truth)
        g = {"o": k["pooled"].T @ d, "c": np.array([d.sum()])}
        top, mean = np.split(d[:, None] * w["o"], 2, 1)
        active = k["active"]
        d_level = np.repeat(mean[:, None] / active.shape[1], active.shape[1], 1)
        row, column = np.indices(top.shape)
        d_level[row, active.argmax(1), column] += top
        d_level *= active > 0
        g["b"] = d_level.sum((0, 1))
        g["W"], d_x = np.zeros_like(w["W"]), np.zeros_like(k["x"])
        for i in range(reach):
            seen = k["x"][:, i : i + active.shape[1]]
            g["W"][i] = np.tensordot(seen, d_level, ([0, 1], [0, 1]))
            d_x[:, i : i + active.shape[1]] += d_level @ w["W"][i].T
        g["E"] = np.zeros_like(w["E"])
        np.add.at(g["E"], codes, d_x)
        return g

    def _logits(self, rows: list[tuple[str, str, str]]) -> np.ndarray:
        """The highest logit over each candidate's windows, in steps of 1/64 from -64 to 64, so that candidates can be counted by it."""
        cut = [windows(*r) for r in rows]
        owner = np.repeat(np.arange(len(rows)), [len(c) for c in cut])
        codes = np.array([c for some in cut for c in some])
        out = np.full(len(rows), -np.inf)
        for at in range(0, len(codes), 1024):
            np.maximum.at(out, owner[at : at + 1024], self._forward(codes[at : at + 1024]))
        return np.clip(np.rint(out * 64) / 64, -64, 64)

    def probabilities(self, rows: list[tuple[str, str, str]]) -> np.ndarray:
        """Calibrated probability that each candidate (text before, held and after) is a secret."""
        if not self.weights or not rows:
            return np.zeros(len(rows))
        return _sigmoid(self.slope * self._logits(rows) + self.shift)

    def accepts(self, rows: list[tuple[str, str, str]]) -> np.ndarray:
        least = np.array([self.thresholds[shape(held)] for _, held, _ in rows])
        return self.probabilities(rows) >= least if self.weights and rows else np.zeros(len(rows), bool)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _untrained(settings: Settings) -> SecretModel:
    rng = np.random.default_rng(settings.seed)
    draw = lambda *size: rng.normal(0, size[-2] ** -0.5 / 2, size)
    return SecretModel(settings, {
        "E": rng.normal(0, 0.5, (2 * CODES, settings.width)), "W": draw(settings.reach, settings.width, settings.filters),
        "b": np.zeros(settings.filters), "o": rng.normal(0, 0.2, 2 * settings.filters), "c": np.zeros(1)})


def _moved(rows: list[tuple[str, str, str]], secret: np.ndarray, rng: np.random.Generator) -> list[tuple[str, str, str]]:
    """Each secret with the surroundings of a candidate that is none, so that the network knows secrets without a telling name before them."""
    plain = np.flatnonzero(~secret)
    return [(rows[i][0], rows[k][1], rows[i][2]) for k, i in zip(np.flatnonzero(secret), rng.choice(plain, secret.sum()))]


def _learn(model: SecretModel, rows: list[tuple[str, str, str]], secret: np.ndarray, steps: int, rng: np.random.Generator) -> None:
    """Train on every row at least once, with both classes in equal parts, however rare secrets are."""
    extra = _moved(rows, secret, rng)
    cut = [windows(*r) for r in rows + extra]
    codes = np.array([c for some in cut for c in some])
    truth = np.repeat(np.concatenate([secret, np.ones(len(extra))]), [len(c) for c in cut]).astype(float)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.weights.items()}
    classes, half = [np.flatnonzero(truth == c) for c in (0, 1)], model.settings.batch // 2
    steps = max(steps, *(math.ceil(len(c) / half) for c in classes))
    turns = [np.concatenate([rng.permutation(c) for _ in range(math.ceil(steps * half / len(c)))]) for c in classes]
    for step in range(1, steps + 1):
        some = np.concatenate([t[(step - 1) * half : step * half] for t in turns])
        for k, grad in model._gradients(codes[some], truth[some]).items():
            m, v = moments[k]
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            model.weights[k] = model.weights[k] - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def fit(rows: list[tuple[str, str, str]], secret: np.ndarray, settings: Settings | None = None) -> SecretModel:
    """Train on labelled candidates in memory; a quarter only calibrates.

    A checksum chooses it: of a secret alone, so that none is both learnt and
    judged, but of other candidates with their surroundings, since the same
    words come back in new texts.
    """
    settings = settings or Settings()
    secret = np.asarray(secret, bool)
    back = np.array([zlib.crc32((r[1] if s else "".join(r)).encode()) % 4 == 0 for r, s in zip(rows, secret)], bool)
    if any(not 0 < secret[part].sum() < part.sum() for part in (back, ~back)):
        return SecretModel(settings)
    model, rng = _untrained(settings), np.random.default_rng(settings.seed)
    _learn(model, [rows[i] for i in np.flatnonzero(~back)], secret[~back], settings.steps, rng)
    known = [rows[i] for i in np.flatnonzero(back)]
    extra = _moved(known, secret[back], rng)
    known += extra
    _calibrate(model, model._logits(known), np.array([shape(held) for _, held, _ in known]), np.concatenate([secret[back], np.ones(len(extra), bool)]), np.ones(len(known)))
    return model


def _calibrate(model: SecretModel, logit: np.ndarray, shapes: np.ndarray, secret: np.ndarray, many: np.ndarray) -> None:
    """Turn logits into probabilities, and set the highest thresholds that keep the wanted recall.

    ``many`` candidates share each logit, shape and label.  A threshold lies
    halfway down to the next candidate that is no secret.
    """
    yes, no = many[secret].sum(), many[~secret].sum()
    truth = np.where(secret, (yes + 1) / (yes + 2), 1 / (no + 2))  # drawn in, so that clean classes stay finite
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(slope * logit + shift)
        weight, miss = many * (p * (1 - p) + 1e-9), many * (p - truth)
        hessian = np.array([[(weight * logit**2).sum() + 1e-3, (weight * logit).sum()], [(weight * logit).sum(), weight.sum() + 1e-3]])
        change = np.linalg.solve(hessian, [(miss * logit).sum(), miss.sum()])
        slope, shift = slope - np.clip(change[0], -1, 1), shift - np.clip(change[1], -1, 1)
    model.slope, model.shift = max(slope, 1e-3), shift
    level = model.slope * logit + model.shift

    def threshold(part: np.ndarray) -> float:
        known = np.flatnonzero(part & secret)
        known = known[np.argsort(level[known])]
        up_to = np.cumsum(many[known])
        least = level[known[np.searchsorted(up_to, int((1 - model.settings.recall) * up_to[-1]), side="right")]]
        below = level[part & ~secret & (level < least)]
        return float(_sigmoid((least + max(below.max(initial=-np.inf), least - 4)) / 2))

    everything = threshold(np.ones(len(level), bool))
    model.thresholds = [threshold(shapes == s) if many[secret & (shapes == s)].sum() >= model.settings.min_known else everything for s in range(len(SHAPES) + 1)]


def _in_parts(rows: DataFrame, settings: Settings) -> tuple[DataFrame, int]:
    """Spread candidates over parts of about ``settings.part`` windows, and the number of parts; none if a class is missing.

    Each part needs both classes, so the rows of a rare one go to several
    parts; all but the first ``copy`` are repeats.
    """
    size = F.sum(F.length("held") / (INSIDE // 2) + 1)
    classes = {r.secret: r for r in rows.groupBy("secret").agg(F.count("*").alias("n"), size.alias("size")).collect()}
    if len(classes) < 2:
        return rows, 0
    parts = math.ceil(sum(r.size for r in classes.values()) / settings.part)
    copies = {secret: min(parts, math.ceil(settings.batch * parts / r.n)) for secret, r in classes.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("secret"), copies[True]).otherwise(copies[False])))
    part = F.pmod(F.xxhash64("before", "held", "after") + F.col("copy"), F.lit(parts)).cast("int")
    return rows.withColumn("copy", copy).withColumn("part", part).repartition(parts, "part"), parts


def _read_part(table: pa.Table) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    return list(zip(*(table[c].to_pylist() for c in ("before", "held", "after")))), np.array(table["secret"].to_pylist(), bool)


ORDER = [(c, "ascending") for c in ("held", "before", "after", "secret")]
UNIT = 2.0**-32     # of weights as whole numbers, whose sum is the same in any order


def _average_round(rows: DataFrame, model: SecretModel, steps: int, number: int) -> None:
    """Let every part train the model on all its rows, and set the model to the mean of what they learnt."""

    def learn(table: pa.Table) -> pa.Table:
        own = SecretModel(model.settings, dict(model.weights))
        part, (some, secret) = table["part"][0].as_py(), _read_part(table.sort_by(ORDER))
        if 0 < secret.sum() < len(secret):
            _learn(own, some, secret, steps, np.random.default_rng([model.settings.seed, number, part]))
        flat = np.concatenate([w.ravel() for w in own.weights.values()])
        return pa.table({"weights": pa.array([np.rint(flat / UNIT).astype(np.int64)], pa.list_(pa.int64()))})

    learnt = rows.groupBy("part").applyInArrow(learn, "weights array<long>").select(F.posexplode("weights").alias("at", "weight"))
    mean = {r.at: float(r.total) / r.n * UNIT for r in learnt.groupBy("at").agg(F.sum("weight").alias("total"), F.count("*").alias("n")).collect()}
    flat, at = np.array([mean[i] for i in range(len(mean))]), 0
    for name, w in model.weights.items():
        model.weights[name] = flat[at : at + w.size].reshape(w.shape)
        at += w.size


def _counted_logits(rows: DataFrame, model: SecretModel) -> DataFrame:
    """How many candidates, secrets also in the surroundings of others, have each logit, shape and label."""

    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by(ORDER)
        some, secret = _read_part(table)
        many = np.where(np.array(table["copy"]) == 1, np.array(table["many"]), 0)
        extra = _moved(some, secret, np.random.default_rng(model.settings.seed)) if not secret.all() else []
        every = some + extra
        return pa.table({"logit": model._logits(every), "shape": pa.array([shape(held) for _, held, _ in every], pa.int32()),
                         "secret": np.concatenate([secret, np.ones(len(extra), bool)]), "many": np.concatenate([many, many[secret][: len(extra)]])})

    judged = rows.groupBy("part").applyInArrow(judge, "logit double, shape int, secret boolean, many long")
    return judged.where("many > 0").groupBy("logit", "shape", "secret").agg(F.sum("many").alias("many"))


def train_scanner(found: DataFrame, settings: Settings | None = None) -> SecretModel:
    """Train on all labelled candidates: before, held, after and secret.

    A quarter only calibrates, chosen as in ``fit``.  The network sees equal
    candidates once a round; calibration counts each of them.
    """
    settings = settings or Settings()
    around = [F.coalesce(c, F.lit("")).alias(c) for c in ("before", "after")]
    rows = found.where("held is not null and secret is not null").groupBy(*around, "held", F.col("secret").cast("boolean").alias("secret")).agg(F.count("*").alias("many"))
    rows = stored(rows, "secret-labels")
    back = F.crc32(F.when(F.col("secret"), F.col("held")).otherwise(F.concat("before", "held", "after")).cast("binary")) % 4 == 0
    (learnt, parts), (known, known_parts) = _in_parts(rows.where(~back), settings), _in_parts(rows.where(back), settings)
    if not parts or not known_parts:
        return SecretModel(settings)
    model, rounds = _untrained(settings), settings.rounds if parts > 1 else 1
    for number in range(rounds):
        _average_round(learnt, model, math.ceil(settings.steps / rounds), number)
    counted = sorted(_counted_logits(known, model).collect())
    _calibrate(model, *(np.array([r[c] for r in counted]) for c in ("logit", "shape", "secret", "many")))
    return model


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None, settings: Settings | None = None) -> DataFrame:
    """Secrets of every document: doc_id and spans, an array of kind, start and end.

    ``documents`` has doc_id and text.  Spans count code points, end
    exclusive, and are sorted by start, then kind as in ``KINDS``.  What a rule
    matched always stays; the network adds candidates that touch no such span.
    It learns from ``labelled`` (before, held, after, secret), or else from the
    documents' own candidates as the rules label them.  Null and empty texts
    have no spans; without labels of both classes only the rules count.
    """
    read = stored(find_candidates(documents), "secret-candidates")
    model = train_scanner(read.select(F.inline("found")) if labelled is None else labelled, settings)
    order = {kind: i for i, kind in enumerate(KINDS)}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, found = (batch.column(c).to_pylist() for c in ("spans", "found"))
            open_ = [(i, c) for i, some in enumerate(found) for c in some if not c["secret"]]
            for (i, c), yes in zip(open_, model.accepts([(c["before"], c["held"], c["after"]) for _, c in open_])):
                if yes:
                    spans[i].append({"kind": LEARNED, "start": c["start"], "end": c["end"]})
            spans = [sorted(some, key=lambda s: (s["start"], order[s["kind"]])) for some in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPAN_TYPE)], names=["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(judge, f"doc_id {id_type}, spans array<{SPAN}>")
