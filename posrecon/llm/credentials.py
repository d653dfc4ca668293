"""Credentials in text: labelled secrets, access keys, long hex strings, and weak parts that complete each other.

Three kinds of spans count on their own: ``assign`` (a secret's name, then
``:`` or ``=`` and a value), ``access`` (a cloud access key id) and ``hex`` (a
long run of hex digits).  Other parts mean little alone: an account name, a
service address, an unlabelled random-looking string.  They are reported only
where complementary parts lie in one scope, a stretch of text around an
identifier:

* a random-looking string (``secret``) needs an identifier in its scope;
* an account name (``identifier``) needs a secret of any kind;
* a service address (``endpoint``) needs an identifier that has a secret.

Parts of one document are joined as intervals over sorted starts, so a text
with very many of them costs no more than sorting them, and a very long secret
reaches as far as its last character.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE_KINDS = KINDS[:3]

# Characters on either side of an identifier that belong to its scope.
SCOPE = 200

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
IDENTIFIER = re.compile(r"""(?:client_?id|account_?id|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
                        re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"""[a-z][a-z0-9+:]*://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[a-z0-9.:-]{4,}""",
                      re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class _Parts:
    """Intervals by start, to be asked whether any of them reaches into a scope."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [s for s, _ in spans]
        self.reach = list(accumulate((e for _, e in spans), max))

    def near(self, start: int, end: int) -> bool:
        """Whether one lies, in part at least, in the scope around ``start`` to ``end``."""
        before = bisect_right(self.starts, end + SCOPE)
        return before > 0 and self.reach[before - 1] >= start - SCOPE


def _linked(text: str, base: list[tuple]) -> list[tuple]:
    """Weak parts of one text that have their complement in scope."""
    taken = sorted((s, e) for _, s, e in base)

    def free(m: re.Match) -> bool:
        at = bisect_left(taken, (m.end(), 0)) - 1
        return at < 0 or taken[at][1] <= m.start()

    names = [m.span() for m in IDENTIFIER.finditer(text) if free(m)]
    keys = [(s, e) for kind, s, e in base if kind == "access"]
    owners = sorted(names + keys)
    if not owners:
        return []
    near_owner = _Parts(owners).near
    weak = [m.span() for m in RANDOM.finditer(text)
            if free(m) and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
            and near_owner(*m.span())]
    near_secret = _Parts(weak + [(s, e) for kind, s, e in base if kind != "access"]).near
    near_complete = _Parts(o for o in owners if near_secret(*o)).near
    found = [("identifier", s, e) for s, e in names if near_secret(s, e)]
    found += [("secret", s, e) for s, e in weak]
    return found + [("endpoint", *m.span()) for m in ENDPOINT.finditer(text) if free(m) and near_complete(*m.span())]


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text in code points, by start and then by kind."""
    if not text:
        return []
    labelled = "=" in text or ":" in text
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if labelled else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if labelled or found:
        found += _linked(text, found)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def credential_spans(texts: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t)] for t in texts.to_pylist()], SPANS)


def find_credentials(docs: DataFrame, text: str = "text", into: str = "credentials") -> DataFrame:
    """``docs`` with a new column ``into``, the array of (kind, start, end) spans of each whole text.

    A null or empty text has an empty array.  Rows are never dropped, and
    repeated rows are treated alike.  A column that is called ``into`` already is replaced.
    """
    spans = F.arrow_udf(credential_spans, "array<struct<kind:string,start:int,end:int>>")
    return docs.withColumn(into, spans(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of those, and the list of all spans."""
    found = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    spans = F.col("credentials")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))
