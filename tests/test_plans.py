"""Plans stay inside the JVM and never form cartesian products."""

import pytest

from pyspark.sql import functions as F

from posrecon.operators import ledger
from posrecon.plans import analytics, daily, entities, history, persistence, tax_ids
from posrecon.plans.inputs import ReconInputs
from posrecon.plans.reports import REPORTS
from posrecon.rules import DEFAULT_AS_OF
from posrecon.scope import Scope
from posrecon.sources import feeds
from posrecon.sources.tables import FeedTables, Tables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("fn", [daily.fund_breaks, daily.managed_breaks, daily.house_account_positions,
                                daily.missing_at_custodian, daily.missing_in_ledger, daily.instrument_dimension,
                                daily.holder_dimension, analytics.top_holders_by_instrument,
                                analytics.instrument_concentration, history.ledger_position_changes])
def test_no_python_and_no_cartesian(spark, sf0001, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, (fn.__name__, op)


def test_scan_pushes_date_filter(spark, sf0001):
    plan = daily.ledger_positions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.split("\n") if "position_history" in line and "PushedFilters" in line]
    assert pushed and ("EqualTo(position_date,2026-11-18)" in pushed[0] or "In(position_date" in pushed[0])


def test_holder_dimension_builds_its_inputs_before(spark, sf0001):
    plan = daily.holder_dimension(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "line_no" not in plan and "security_id" not in plan


def final_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spelled_out_tax_ids_are_not_broadcast(spark):
    ids = spark.range(50).select(F.col("id").cast("string").alias("unknown"))
    pairs = tax_ids.one_error_apart(ids, ids.withColumnRenamed("unknown", "known"))
    assert "Broadcast" not in final_plan(pairs)


def test_candidates_of_similar_names_are_not_moved(spark):
    """No sum, sort or exchange stands above the join in which names meet."""
    names = spark.range(50).select(F.col("id").cast("string").alias("id"), F.concat(F.lit("A B "), F.col("id")).alias("name"))
    top = entities.similar_names(names, names)._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert "Aggregate" not in top and "Join" not in top


def test_holder_lines_are_not_moved_to_their_files(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_plan(feeds.holder_body(FeedTables.from_parquet(spark, sf0001).holder_lines))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lots_are_not_moved_for_excluded_codes(spark, sf0001):
    plan = daily.ledger_positions(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan


def test_reports_share_the_breaks_they_have_in_common(spark, sf0001, monkeypatch):
    from posrecon.plans import reports
    built = []
    for name in ("fund_break_pairs", "managed_break_pairs"):
        monkeypatch.setattr(reports, name, lambda inp, name=name, build=getattr(reports, name): built.append(name) or build(inp))
    inp = ReconInputs(Tables.from_parquet(spark, sf0001), Scope.day(DEFAULT_AS_OF))
    for report in REPORTS.values():
        report(inp)
    assert sorted(built) == ["fund_break_pairs", "managed_break_pairs"]


def test_lag_and_persistence_read_the_ledger_once(spark, sf0001, monkeypatch):
    built = []
    positions = ledger.ledger_positions
    monkeypatch.setattr(ledger, "ledger_positions", lambda *a: built.append(1) or positions(*a))
    history.settlement_lag_breaks(spark, sf0001)
    persistence.break_persistence_model(spark, sf0001)
    assert len(built) == 2
