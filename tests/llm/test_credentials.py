"""Credential spans; every key, password and account in these texts is made up for the test."""

import hashlib
import random
import re
from collections import Counter

from posrecon.llm.credentials import credential_report, find_credentials, spans_of
from tests.llm.corpus import frame

HEX = "0123456789abcdef" * 2


def found(text):
    return [(kind, text[s:e]) for kind, s, e in spans_of(text)]


def test_base_spans_and_their_least_lengths():
    text = f"é PASSWORD = 'abcd1234' token:short api-key=abcdefgh apikey=abcdefgh {HEX} {HEX[:31]} AKIAABC"
    assert found(text) == [("assign", "PASSWORD = 'abcd1234"), ("assign", "apikey=abcdefgh"), ("hex", HEX)]
    assert found("AKIAABCDEFGHIJKL AKIAABCDEFGHIJK") == [("access", "AKIAABCDEFGHIJKL")]


def test_a_dropped_match_still_uses_up_its_text():
    assert found('token: secret="abcdefgh12"') == []


def test_equal_starts_follow_the_order_of_kinds():
    assert [k for k, _ in found(f"secret={HEX}")] == ["assign", "hex"]


def test_weak_parts_count_only_together():
    weak, host = "Zx81kLmQ02vNt7RbYc55", "https://db.example.com/x"
    assert found(f"see {weak} at {host}") == []
    assert found("user=somebody") == []
    assert found(f"user=somebody {weak} {host}") == [("identifier", "user=somebody"), ("secret", weak), ("endpoint", host)]
    assert found("user=somebody " + "far " * 100 + weak) == []


def test_a_long_secret_reaches_as_far_as_its_end():
    long = "secret=" + "x1" * 200
    assert [k for k, _ in found(f"{long} user=somebody")] == ["assign", "identifier"]
    assert [k for k, _ in found(f"user=somebody {long}")] == ["identifier", "assign"]


def test_report_equals_a_plain_scan(spark, workdir):
    pick = random.Random(3)
    parts = ["token=abcdefgh1", "Password: 'x'", "api_key = 12345678", HEX, HEX[:20], "AKIAABCDEFGHIJKLMN", "AKIA12", "é", "user=somebody",
             "Zx81kLmQ02vNt7RbYc55", "\n", "passwd:" + HEX, "sometoken==abcdefgh"]
    texts = [None, ""] + [pick.choice([" ", ""]).join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(200)]
    frame(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    got = {r["doc_id"]: r for r in credential_report(spark, workdir).collect()}
    assert len(got) == len(texts)
    assign = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "", re.ASCII) if len(m[1]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        base = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans))
        r, counts = got[i], Counter(k for _, k, _ in spans)
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == (counts[0], counts[1], counts[2])
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest() and set(filter(None, base.split(","))) <= set(r["spans"].split(","))


def test_rows_stay_as_they_are(spark):
    out = find_credentials(frame(spark, [None, "", "token=abcdefgh"] * 2)).orderBy("doc_id").collect()
    assert [len(r["credentials"]) for r in out] == [0, 0, 1] * 2
    assert find_credentials(frame(spark, [])).count() == 0
