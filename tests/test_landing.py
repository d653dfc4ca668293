"""Raw feed files read from a landing folder keep exact per-file line numbers."""

import os

from pyspark.sql import SparkSession

from posrecon.sources import feeds
from posrecon.sources.landing import feed_glob, read_feed_lines, read_latest_deliveries
from tests.helpers import bag


def test_line_numbers_across_splits(spark, workdir):
    # Made-up feed lines for the test, with accents written in Latin-1.
    files = {
        "47310_261118_DPOSICAOCUSTODIA_1.CETIP": [f"GESTORA;4731000{i % 3};CLIENTE;CDB;CDB{i:05d};x;;0;20200101;20300101;;0;0;{i},5"
                                                  for i in range(3000)],
        "47310_261118_DPOSICAOCUSTODIA_2.CETIP": ["AÇÃO;1;2;3;4", "  linha com espaço  ", "fim"],
        "47310_261119_DPOSICAOCUSTODIA_1.CETIP": ["outro dia"],
        "52806_261118_DDADOS_1.CETIP21-SAP": ["CONTA;NOME", "1;Fundo Ímpar"],
    }
    for name, lines in files.items():
        with open(os.path.join(workdir, name), "wb") as fh:
            fh.write(("\r\n".join(lines) + "\r\n").encode("latin-1"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_feed_lines(spark, feed_glob(workdir, feeds.CUSTODY, "47310", None)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [(n, i + 1, line) for n, lines in files.items() if "DPOSICAOCUSTODIA" in n for i, line in enumerate(lines)]
    assert bag(got) == bag(want)


def test_day_glob_selects_one_day(spark, workdir):
    from datetime import date
    assert feed_glob("/x", feeds.HOLDER, "47310", date(2026, 11, 18)) == "/x/47310_261118_DPOSCUSTANALITICO_*.SIC"


def test_latest_deliveries_and_line_ends(spark, workdir):
    name = "47310_261118_DPOSCUSTANALITICO_{}.SIC".format
    files = {  # made-up contents for the test
        f"2026-11-19/{name(1)}": b"old\n", f"2026-11-20/{name(1)}": b'a\r\r\n\n "b" \r\nc\rd\n\xe7\r',
        f"2026-11-19/{name(2)}": b"gone\n", f"2026-11-20/{name(2)}": b"",
        f"2026-11-19/{name(3)}": b"x\r\n\r\n", f"2026-11-19/{name(4)}.part": b"unfinished\n",
    }
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{workdir}/{path}"), exist_ok=True)
        with open(f"{workdir}/{path}", "wb") as fh:
            fh.write(content)
    got = {(r["file_name"], r["line_no"]): r["line"] for r in read_latest_deliveries(spark, workdir).collect()}
    want = {name(1): ["a\r", "", ' "b" ', "c\rd", "ç\r"], name(3): ["x", ""]}
    assert got == {(n, i + 1): line for n, lines in want.items() for i, line in enumerate(lines)}
