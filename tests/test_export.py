"""Exported report files: read back with a CSV reader, and replaced as whole sets."""

import csv
import glob
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from posrecon.plans import daily
from posrecon.plans.export import export_reports, exported_files, report_export_csv
from posrecon.rules import DEFAULT_AS_OF
from tests.helpers import bag

DAYS = [date(2026, 11, 17), date(2026, 11, 18)]


def read_back(folder):
    (path,) = glob.glob(f"{folder}/part-*")
    with open(path, encoding="utf-8", newline="") as f:
        return list(csv.reader(f, delimiter=";"))


def files_of(spark, root):
    return {(r["as_of"], r["report"]): r["folder"] for r in exported_files(spark, root).collect()}


def test_odd_fields_survive_and_a_rerun_replaces_the_set(spark, workdir):
    # Made-up names that hold separators, quotes and line ends.
    rows = [(DAYS[0], "B", 2, 'a;b"c"', True, Decimal("1.50")), (DAYS[0], "B", 1, "two\r\nlines", None, None),
            (DAYS[0], "A", None, "São; ", False, Decimal("100")), (DAYS[0], "A", None, "São; ", False, Decimal("100")),
            (DAYS[1], None, 1, "", True, Decimal("0"))]
    df = spark.createDataFrame(rows, "as_of date, instrument string, client_id long, name string, flag boolean, n decimal(24,8)")
    other = df.select("as_of", "instrument").where(F.col("as_of") == F.lit(DAYS[0]))
    got = export_reports({"x": df, "y": other}, DAYS, workdir)
    files = files_of(spark, workdir)
    assert set(files) == {(DAYS[0], "x"), (DAYS[1], "x"), (DAYS[0], "y")}
    assert read_back(files[DAYS[0], "x"]) == [
        ["instrument", "client_id", "name", "flag", "n"], ["A", "NA", "São; ", "Não", "100"], ["A", "NA", "São; ", "Não", "100"],
        ["B", "1", "two\r\nlines", "NA", "NA"], ["B", "2", 'a;b"c"', "Sim", "1.5"]]
    assert got.where("is_header").count() == 3 and got.where("record = 'B;2;\"a;b\"\"c\"\"\";Sim;1.5'").count() == 1
    export_reports({"x": df.limit(0), "y": other}, DAYS[:1], workdir)
    assert set(files_of(spark, workdir)) == {(DAYS[1], "x"), (DAYS[0], "y")}


def test_files_hold_the_days_reports(spark, sf0001, workdir):
    got = report_export_csv(spark, sf0001, DEFAULT_AS_OF, DEFAULT_AS_OF, out_dir=workdir)
    files = files_of(spark, workdir)
    for name in ("fund_breaks", "managed_breaks", "house_account_positions", "missing_at_custodian", "missing_in_ledger"):
        want = getattr(daily, name)(spark, sf0001)
        if want.isEmpty():
            assert (DEFAULT_AS_OF, name) not in files
            continue
        header, *rows = read_back(files[DEFAULT_AS_OF, name])
        assert header == want.columns and bag(rows) == bag(daily.render_report(want).collect())
        assert got.where(F.col("report") == name).count() == len(rows) + 1
