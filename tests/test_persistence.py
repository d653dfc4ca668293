"""The break persistence model: its labels against a recount from the break history, and held-out ranking."""

import pytest

from posrecon.functions.scalar import business_days
from posrecon.plans.history import break_history
from posrecon.plans.persistence import break_persistence_model
from posrecon.rules import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF

HORIZON = 3


def brute_force_labels(history_rows, dates, horizon):
    """New breaks (present on a day, absent the business day before) and whether they are open ``horizon`` days on."""
    index = {d: i + 1 for i, d in enumerate(dates)}
    present = {(r["report"], r["tax_id"], r["instrument"], index[r["as_of"]]) for r in history_rows}
    out = {}
    for report, tax_id, instrument, i in present:
        if i == 1 or (report, tax_id, instrument, i - 1) in present:
            continue
        label = None
        if i + horizon <= len(dates):
            label = 1.0 if (report, tax_id, instrument, i + horizon) in present else 0.0
        out[(dates[i - 1], report, tax_id, instrument)] = label
    return out


def auc(pairs):
    pos = [p for p, label in pairs if label == 1.0]
    neg = [p for p, label in pairs if label == 0.0]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark, sf001, odd):
    return {name: break_persistence_model(spark, d, horizon=HORIZON).collect()
            for name, d in {"regular": sf001, "odd": odd}.items()}


@pytest.mark.parametrize("which", ["regular", "odd"])
def test_labels_match_a_recount_of_the_history(spark, sf001, odd, scored, which):
    data_dir = {"regular": sf001, "odd": odd}[which]
    dates = business_days(DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF)
    want = brute_force_labels(break_history(spark, data_dir).collect(), dates, HORIZON)
    rows = scored[which]
    got = {(r["as_of"], r["report"], r["tax_id"], r["instrument"]): r["label"] for r in rows}
    assert len(got) == len(rows)
    assert got == want


@pytest.mark.parametrize("which", ["regular", "odd"])
def test_split_is_by_time_and_probabilities_are_valid(scored, which):
    rows = scored[which]
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all((r["split"] == "score") == (r["label"] is None) for r in rows)
    train = [r["as_of"] for r in rows if r["split"] == "train"]
    test = [r["as_of"] for r in rows if r["split"] == "test"]
    assert train and test and max(train) < min(test)


def test_held_out_days_are_ranked_better_than_chance(scored):
    pairs = [(r["probability"], r["label"]) for r in scored["regular"] if r["split"] == "test"]
    assert auc(pairs) > 0.7
