"""Secret scans against plain readings of the rules. All credentials are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import queries, secret_scan

RNG = random.Random(11)


def key(n: int = 40, letters: str = "0123456789abcdef") -> str:
    return "".join(RNG.choices(letters, k=n))


def prose(n: int) -> str:
    return " ".join(RNG.choice(["the", "river", "unquestionableness", "of", "counterrevolutionary", "stone", "2024", "well-established-things"]) for _ in range(n))


TEXTS = ["secret: token: abcdef12", "TOKEN = 'abc' password=hunter22 PaſSword=ignored", f"é🙂 api_key:{key(5)}x AKIA{'Q7' * 8} AKIASHORT", f"hash {key()} {key(23)}g", None, "", "apikey=" + "=" * 6]


def test_rules_drop_short_matches_after_matching():
    for text in filter(None, TEXTS):
        plain = []
        for kind, pattern, least in (("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6), ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24)):
            plain += [(kind, *m.span()) for m in re.finditer(pattern, text, re.A) if len(m.group(1)) >= least]
        assert secret_scan.rule_spans(text) == plain
    assert secret_scan.rule_spans(TEXTS[0]) == []  # the first match takes the second name as its value


def test_network_finds_secrets_without_a_telling_name():
    rows = [(prose(3)[-24:] + " ", RNG.choice(["unquestionableness", "counterrevolutionary", "well-established-things", key(16, "0123456789")]), " of") for _ in range(300)]
    rows += [("token = ", key(), "") for _ in range(200)]
    model = secret_scan.fit(rows, np.arange(500) >= 300)
    fresh = [("the river ", key(), " of"), ("the river ", key(200), " of"), ("token = ", "counterrevolutionaries", " of"), ("of ", "well-established-habits", "")]
    assert model.accepts(fresh).tolist() == [True, True, False, False]
    assert ((model.probabilities(rows) >= 0.5) == (np.arange(500) >= 300)).mean() > 0.98


def test_gradients_match_differences():
    model = secret_scan.fit([("a", key(16), "b") for _ in range(40)] + [("a", "z" * RNG.randint(16, 30), "b") for _ in range(40)], np.arange(80) < 40, secret_scan.Settings(steps=5))
    codes, truth = np.array([secret_scan.windows("x", key(20), "")[0] for _ in range(3)]), np.array([0.0, 1, 1])
    loss = lambda: float(np.mean(np.log1p(np.exp(-(2 * truth - 1) * model._forward(codes)))))
    gradients = model._gradients(codes, truth)
    for name, at in (("E", (int(codes[0, 30]), 1)), ("W", (2, 1, 3)), ("b", (4,)), ("o", (1,)), ("c", (0,))):
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradients[name][at], abs=1e-6)
        model.weights[name][at] += 1e-5


def test_scan_keeps_rule_spans_and_adds_learned_ones(spark, tmp_path):
    texts = TEXTS + [prose(30) + f' token = "{key()}" ' + prose(5) for _ in range(150)] + [prose(40) for _ in range(100)]
    bare = "it said " + key(30).upper().replace("A", "1") + " " + prose(9)
    texts.append(bare)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.secrets(spark, str(tmp_path)).collect()}
    order = ["assign", "access", "hex"]
    for i, text in enumerate(texts):
        spans = sorted(secret_scan.rule_spans(text or ""), key=lambda s: (s[1], order.index(s[0])))
        line = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert found[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert [found[i][f"n_{k}"] for k in order] == [sum(s[0] == k for s in spans) for k in order]
        assert [s for s in found[i].spans.split(",") if s and not s.startswith("learned")] == [s for s in line.split(",") if s]
    assert sum("learned" in r.spans for r in found.values()) <= 3
    assert secret_scan.scan_secrets(rows.where("false")).count() == 0
    assert secret_scan.scan_secrets(rows.where("doc_id < 7")).select(F.explode("spans")).count() > 0


def test_scanner_learns_from_every_candidate(spark, monkeypatch):
    """Thresholds and weights follow from all rows, whatever their number and order."""
    plain = [("the ", key(18, "ghijklmnop"), " of", False) for _ in range(900)]
    known = [("token = ", key(32), "", True) for _ in range(60)]
    rows = spark.createDataFrame(plain + known + known[:5], "before string, held string, after string, secret boolean")
    settings = secret_scan.Settings(part=400, steps=100)
    counted = []
    calibrate = secret_scan._calibrate
    monkeypatch.setattr(secret_scan, "_calibrate", lambda model, *columns: (counted.append(columns), calibrate(model, *columns)))
    model = secret_scan.train_scanner(rows.repartition(3), settings)
    back = lambda some: sum(zlib.crc32((r[1] if r[3] else "".join(r[:3])).encode()) % 4 == 0 for r in some)
    _, _, secret, many = counted[0]
    assert many[~secret].sum() == back(plain)
    assert many[secret].sum() == 2 * back(known + known[:5])  # each also in other surroundings
    again = secret_scan.train_scanner(rows.orderBy("held").coalesce(1), settings)
    assert all((model.weights[k] == again.weights[k]).all() for k in model.weights) and model.thresholds == again.thresholds
    assert model.accepts([("the ", key(32), " of"), ("token = ", key(18, "ghijklmnop"), "")]).tolist() == [True, False]


def test_every_candidate_is_trained_on(monkeypatch):
    seen = set()
    gradients = secret_scan.SecretModel._gradients
    monkeypatch.setattr(secret_scan.SecretModel, "_gradients", lambda self, codes, truth: (seen.update(map(bytes, codes)), gradients(self, codes, truth))[1])
    rows = [("a ", key(20), "") for _ in range(10)] + [("b ", key(20, "xyz"), "") for _ in range(700)]
    secret_scan._learn(secret_scan._untrained(secret_scan.Settings()), rows, np.arange(710) < 10, 1, np.random.default_rng(1))
    assert {bytes(w) for r in rows for w in secret_scan.windows(*r)} <= seen
