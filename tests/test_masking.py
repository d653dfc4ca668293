"""Masked copies: keyed masks are one to one, and the copy reconciles like the original."""

from datetime import date

from pyspark.sql import functions as F

from posrecon.functions.masking import mask_digits, mask_name, mask_tax_id
from posrecon.plans import reports
from posrecon.plans.inputs import ReconInputs
from posrecon.plans.masked_copy import mask_holder_lines, masked_reconciliation
from posrecon.plans.stored_day import all_rows
from posrecon.scope import Scope
from posrecon.sources.tables import Tables, read_table
from tests.helpers import bag

KEY = "made up for the test"


def test_masks_of_each_length_are_a_permutation(spark):
    for size in (1, 2, 3, 4):
        ids = spark.range(10**size).select(F.lpad(F.col("id").cast("string"), size, "0").alias("d"))
        got = [r[0] for r in ids.select(mask_digits(F.col("d"), KEY)).collect()]
        assert sorted(got) == [str(i).zfill(size) for i in range(10**size)]
        assert size == 1 or got != sorted(got)


def test_spellings_keep_their_form_and_agree(spark):
    # Made-up tax ids.
    ids = ["12.345.678/0001-90", " 12345678000190", "12345678000191", "", None, "a1-", "0" * 18, "9" * 36, "9" * 37, "9" * 90]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ids)], "i int, t string")
    run = lambda key: [r[0] for r in df.orderBy("i").select(mask_tax_id(F.col("t"), key)).collect()]
    got = run(KEY)
    digits = lambda t: "".join(c for c in t if c in "0123456789")
    form = lambda t: t and "".join("#" if c in "0123456789" else c for c in t)
    assert [form(t) for t in got] == [form(t) for t in ids]
    assert digits(got[0]) == digits(got[1]) != digits(got[2]) and got[3:5] == ["", None]
    assert got == run(KEY) != run("another key")
    assert all(a != b for a, b in zip(got, ids) if a and len(a) > 3)


def test_names(spark):
    df = spark.createDataFrame([("Ana; Só",), ("ANA; SÓ ",), ("",), (" ",), (None,)], "n string")
    a, b, *rest = [r[0] for r in df.select(mask_name(F.col("n"), KEY)).collect()]
    assert a == b and "ANA" not in a and ";" not in a and rest == ["", " ", None]


def test_holder_lines_keep_headers_and_hide_short_lines(spark):
    name = "47310_261118_DPOSCUSTANALITICO_1.SIC"
    # Made-up lines: a header, a position cut short, one without a number, a trailer; then a file of another name.
    rows = [(name, 1, "0;X;2026;47310;V1"), (name, 2, "D;1;CONTA;F;123.4;ANA"), (name, None, "D;1;CONTA;F;5;ANA"),
            (name, 3, "9;2;FIM"), (None, 1, "D;1;CONTA;F;5;ANA"), (name, 2, None)]
    got = mask_holder_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"), KEY).collect()
    lines = [r["line"] for r in got]
    assert len(got) == len(rows) and None in lines and {"0;X;2026;47310;V1", "9;2;FIM"} < set(lines)
    hidden = [line for line in lines if line and line.startswith("D;1;NAME ")]
    assert len(hidden) == 3 and not any("ANA" in line for line in hidden)


def test_copy_reconciles_like_the_original(spark, sf0001, odd, workdir):
    day = date(2026, 11, 18)
    for data in (sf0001, odd):
        copy = f"{workdir}/{data.rsplit('/', 1)[1]}"
        got = masked_reconciliation(spark, data, day, KEY, out_dir=copy)
        original = ReconInputs(Tables.from_parquet(spark, data), Scope.day(day), persist="checkpoint").prepare()
        want = all_rows({name: build(original) for name, build in reports.REPORTS.items()})
        assert bag(got.collect()) == bag(want.withColumn("tax_id", mask_tax_id(F.col("tax_id"), KEY)).collect())
        assert want.where("tax_id is not null").count() > 0
        names = {r[0] for t in ("persons", "portfolios") for r in read_table(spark, data, t).select("name").collect() if r[0]}
        kept = {r[0] for t in ("persons", "portfolios") for r in read_table(spark, copy, t).select("name").collect() if r[0]}
        assert names and not names & kept
        for t in ("persons", "portfolios", "registry_lines", "holder_lines", "custody_lines", "position_history"):
            assert read_table(spark, copy, t).count() == read_table(spark, data, t).count()
