"""Continuous intake of landing folders against the batch ingest of the same files."""

import random
from posrecon.sources import feeds
from posrecon.sources.landing import delivery_of
from posrecon.streaming.landing_ingest import delivery_log, ingest_landing, stored_records, take_in
from tests.test_redelivery import land

NAMES = ["47310_261118_DPOSICAOCUSTODIA_1.CETIP", "52806_261118_DPOSICAOCUSTODIA_1.CETIP", "47310_261117_DPOSCUSTANALITICO_1.SIC",
         "47310_261118_DPOSCUSTANALITICO_2.SIC", "52806_261118_DDADOS_1.CETIP21-SAP", "47310_269999_DPOSICAOCUSTODIA_1.CETIP"]


def made_up(seed):
    """Made-up deliveries for the test, with bad quantities, short lines, empty files and an unfinished upload."""
    pick, files = random.Random(seed), {}
    for day in ("2026-11-19", "2026-11-20", "2026-11-23"):
        for name in NAMES:
            if pick.random() < 0.8:
                line = lambda: ";".join(pick.choice(["1", "12,5", "X", ""]) for _ in range(pick.choice([2, 14, 21, 21])))
                files[f"{day}/{name}"] = [line() for _ in range(pick.choice([0, 1, 2, 30]))]
    return files | {f"2026-11-19/{NAMES[0]}.part": ["1;2"]}


def test_batch_taken_in_twice_counts_once(spark, workdir):
    files = {f"2026-11-19/{NAMES[0]}": [";".join("1" * 14)] * 3}
    land(f"{workdir}/landing", files)
    first = ingest_landing(spark, f"{workdir}/landing", f"{workdir}/tables").collect()
    path = f"{workdir}/landing/2026-11-19/{NAMES[0]}"
    take_in(spark, [(*delivery_of(path), path)], f"{workdir}/tables")  # as after a stop between the log and the checkpoint
    assert delivery_log(spark, f"{workdir}/tables").collect() == first
    assert stored_records(spark, f"{workdir}/tables", feeds.CUSTODY).count() == 3
