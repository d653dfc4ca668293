"""Differences between deliveries of a file, against a plain comparison of its lines."""

import os
import random
from collections import Counter, defaultdict
from datetime import date

from posrecon.plans.redelivery import redelivery_diff
from posrecon.sources.landing import read_latest_deliveries

FIELDS = {"DPOSICAOCUSTODIA": (1, 4), "DPOSCUSTANALITICO": (1, 8), "DDADOS": (0,)}


def land(root, files):
    for path, lines in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "wb") as fh:
            fh.write("".join(f"{line}\r\n" for line in lines).encode("latin-1"))


def identity(name, line):
    fields, parts = next(v for k, v in FIELDS.items() if k in name), line.split(";")
    values = tuple(parts[i].strip() if i < len(parts) else "" for i in fields)
    return values if all(values) else None


def plain_diff(name, old, new):
    sides = []
    for own, other in ((old, new), (new, old)):
        left, seen = Counter(other), Counter()
        rest = []
        for i, line in enumerate(own, 1):
            seen[line] += 1
            if seen[line] > left[line]:
                rest.append((i, line))
        sides.append(rest)
    dropped, added = sides
    waiting = defaultdict(list)
    for row in added:
        waiting[identity(name, row[1])].append(row)
    out = []
    for i, line in dropped:
        key = identity(name, line)
        if key is not None and waiting[key]:
            j, other = waiting[key].pop(0)
            out.append(("changed", i, j, line, other))
        else:
            out.append(("dropped", i, None, line, None))
    return out + [("added", None, j, None, line) for rows in waiting.values() for j, line in rows]


def test_equals_a_plain_comparison(spark, workdir):
    pick, files, want = random.Random(5), {}, []
    # Made-up lines for the test: few accounts and instruments, so that lines repeat and share an identity.
    line = lambda: pick.choice(["", "cut;line", ";".join(pick.choice(["A", " A ", "b", ""]) for _ in range(9)) + f";{pick.randint(1, 3)}"])
    for name in ("47310_261118_DPOSICAOCUSTODIA_1.CETIP", "47310_261118_DPOSCUSTANALITICO_2.SIC", "52806_261118_DDADOS_1.CETIP21-SAP"):
        versions = {date(2026, 11, d): [line() for _ in range(n)] for d, n in ((19, 120), (20, 90), (23, 0), (24, 60))}
        versions[date(2026, 11, 25)] = versions[date(2026, 11, 24)][::-1]
        files |= {f"{day}/{name}": lines for day, lines in versions.items()}
        days = sorted(versions)
        want += [(name, new, *row) for old, new in zip(days, days[1:]) for row in plain_diff(name, versions[old], versions[new])]
    files |= {"2026-11-19/47310_261117_DPOSICAOCUSTODIA_1.CETIP": ["once"], "2026-11-20/47310_261118_DPOSICAOCUSTODIA_1.CETIP.part": ["x"]}
    land(workdir, files)
    got = redelivery_diff(spark, workdir)
    assert got.columns == ["file_name", "delivered", "change", "old_line_no", "new_line_no", "old_line", "new_line"]
    assert Counter(map(tuple, got.collect())) == Counter(want) and {r[2] for r in want} == {"changed", "dropped", "added"}


def test_nothing_delivered_twice(spark, workdir):
    land(workdir, {"2026-11-19/47310_261117_DPOSICAOCUSTODIA_1.CETIP": ["once"]})
    assert redelivery_diff(spark, workdir).collect() == []


def test_byte_order_mark_stays(spark, workdir):
    name = "47310_261118_DPOSICAOCUSTODIA_{}.CETIP".format
    os.makedirs(f"{workdir}/2026-11-19")
    for n, content in enumerate([b"\xef\xbb\xbfa\r\nb\r", b"\xef\xbb\xbfa\r\nb\r\n", b"\xef\xbb\xbf\n", b"\xef\xbb\nx"]):
        with open(f"{workdir}/2026-11-19/{name(n)}", "wb") as fh:
            fh.write(content)
    got = {(r["file_name"], r["line_no"]): r["line"] for r in read_latest_deliveries(spark, workdir).collect()}
    assert got == {(name(0), 1): "ï»¿a", (name(0), 2): "b\r", (name(1), 1): "ï»¿a", (name(1), 2): "b",
                   (name(2), 1): "ï»¿", (name(3), 1): "ï»", (name(3), 2): "x"}
