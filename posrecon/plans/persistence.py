"""Which new holder-level breaks will still be open after several business days.

From the break history, a *new* break is one present on a day and absent the
business day before.  Its label says whether it is still present ``horizon``
business days later.  A logistic regression (Spark ML) learns this from the
earlier days and scores every new break; the later days are held out, so the
test split measures how well the ranking generalises.  A break that comes
with a ledger quantity change the same day (the custodian settling a day
late) tends to close at once; small one-sided differences tend to persist.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import business_days
from posrecon.operators import reconcile
from posrecon.plans.history import _day_index, history_and_inputs
from posrecon.rules import DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, DEFAULT_RULES, Rules
from posrecon.schemas import SUM_QTY
from posrecon.session import ensure_checkpoint_dir

FEATURES = ["log_abs_diff", "positive", "one_sided", "relative_diff", "is_fund", "ledger_changed",
            "instrument_breaks", "holder_breaks"]


def _new_breaks(spark: SparkSession, data_dir: str, first: date, last: date, horizon: int, rules: Rules) -> DataFrame:
    dates = business_days(first, last)
    hist, inp = history_and_inputs(spark, data_dir, first, last, rules)
    key = ["report", "tax_id", "instrument"]
    pairs = (hist.groupBy(*key, "as_of")
             .agg(F.min("diff").alias("diff"), F.min("custodian_qty").alias("custodian_qty"),
                  F.min("ledger_qty").alias("ledger_qty"))
             .withColumn("_i", _day_index(dates)))
    present = pairs.select(*key, "_i")
    before = present.withColumn("_i", F.col("_i") + 1)
    later = present.withColumn("_i", F.col("_i") - horizon).withColumn("_open_later", F.lit(True))
    new = pairs.where(F.col("_i") > 1).join(before, [*key, "_i"], "left_anti")
    labelled = (new.join(later, [*key, "_i"], "left")
                .withColumn("label", F.when(F.col("_i") + horizon <= len(dates),
                                            F.coalesce(F.col("_open_later"), F.lit(False)).cast("double"))))
    # A break holds the ledger's total of its own day; only that of the day before is looked up.
    before_qty = reconcile.totals(inp.ledger_positions.withColumn("_i", _day_index(dates) + 1), ["tax_id", "instrument", "_i"],
                                  out="_q_prev", dtype=SUM_QTY)
    changed = F.coalesce("ledger_qty", F.lit(0)) != F.coalesce("_q_prev", F.lit(0))
    per_inst = pairs.groupBy("instrument", "_i").agg(F.count(F.lit(1)).cast("double").alias("instrument_breaks"))
    per_holder = pairs.groupBy("tax_id", "_i").agg(F.count(F.lit(1)).cast("double").alias("holder_breaks"))
    ad = F.abs(F.col("diff").cast("double"))
    scale = F.greatest(F.abs(F.coalesce("custodian_qty", F.lit(0)).cast("double")),
                       F.abs(F.coalesce("ledger_qty", F.lit(0)).cast("double")))
    return (labelled.join(before_qty, ["tax_id", "instrument", "_i"], "left")
            .join(per_inst, ["instrument", "_i"], "left").join(per_holder, ["tax_id", "_i"], "left")
            .select("as_of", *key, "diff", "label", "_i",
                    F.log1p(ad).alias("log_abs_diff"), (F.col("diff") > 0).cast("double").alias("positive"),
                    (F.col("custodian_qty").isNull() | F.col("ledger_qty").isNull()).cast("double").alias("one_sided"),
                    F.when(scale > 0, ad / scale).otherwise(F.lit(1.0)).alias("relative_diff"),
                    (F.col("report") == "fund").cast("double").alias("is_fund"),
                    changed.cast("double").alias("ledger_changed"),
                    F.coalesce("instrument_breaks", F.lit(0.0)).alias("instrument_breaks"),
                    F.coalesce("holder_breaks", F.lit(0.0)).alias("holder_breaks")))


def break_persistence_model(spark: SparkSession, data_dir: str, first: date = DEFAULT_FIRST_AS_OF,
                            last: date = DEFAULT_LAST_AS_OF, horizon: int = 3, train_share: float = 0.6,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score every new break with the probability that it is still open ``horizon`` days later.

    Rows: as_of, report, tax_id, instrument, diff, label (NULL when the
    horizon passes the span), probability, split ('train', 'test' or 'score').
    """
    # Checkpointed: the training passes and the returned scores all read the
    # features, and the scores are consumed after this function returns.
    ensure_checkpoint_dir(spark)
    feats = _new_breaks(spark, data_dir, first, last, horizon, rules).checkpoint()
    # One row per labelled day (bounded by the span), to place the time split.
    days = sorted(r["_i"] for r in feats.where(F.col("label").isNotNull()).select("_i").distinct().collect())
    if not days:
        raise ValueError("the span is too short for the horizon")
    cut = days[max(0, int(len(days) * train_share) - 1)]
    split = (F.when(F.col("label").isNull(), "score").when(F.col("_i") <= cut, "train").otherwise("test"))
    data = feats.withColumn("split", split)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("as_of", "report", "tax_id", "instrument", "diff", "label", "probability", "split")
