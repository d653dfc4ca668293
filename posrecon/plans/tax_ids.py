"""Ledger persons that unknown custodian tax ids probably mean: those one typing error away.

Comparing every unknown id with every person would be a cross join.  Instead
both sides are listed under all spellings with one digit left out: two ids that
differ by one typing error meet under a common key, and few others do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.functions.scalar import strip_ws
from posrecon.plans.daily_sql import ws
from posrecon.plans.checks_sql import UNKNOWN_CUSTODIAN_HOLDERS_SQL
from posrecon.plans.quality import unknown_custodian_holders
from posrecon.rules import DEFAULT_RULES, Rules
from posrecon.sources.tables import LedgerTables


def _places(digits: Column) -> Column:
    return F.sequence(F.lit(1), F.length(digits))


def _without(digits: Column, place: Column) -> Column:
    return F.concat(F.substring(digits, F.lit(1), place - 1), F.substring(digits, place + 1, F.length(digits)))


def _key(kind: str, text: Column, place: Column | None = None) -> Column:
    """The whole id, one with a digit missing anywhere, or one with the digit of a known place missing."""
    return F.struct(F.lit(kind).alias("kind"), (F.lit(0) if place is None else place).alias("place"), text.alias("text"))


def one_error_apart(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (unknown, known, error) of distinct digit texts that are equal or one typing error apart.

    ``error`` says what happened to the known id: equal, replaced (one digit),
    missing (one digit), extra (one digit) or swapped (two neighbouring digits).
    """
    u, k = F.col("unknown"), F.col("known")
    found = lambda error, key: F.struct(F.lit(error).alias("error"), key.alias("key"))
    swapped = lambda p: F.concat(F.substring(u, F.lit(1), p - 1), F.substring(u, p + 1, F.lit(1)), F.substring(u, p, F.lit(1)),
                                 F.substring(u, p + 2, F.length(u)))
    asked = unknown.select("unknown", F.explode(F.concat(
        F.array(found("equal", _key("whole", u)), found("missing", _key("shorter", u))),
        F.transform(_places(u), lambda p: found("extra", _key("whole", _without(u, p)))),
        F.transform(_places(u), lambda p: found("replaced", _key("at", _without(u, p), p))),
        F.transform(F.filter(_places(u), lambda p: F.substring(u, p, F.lit(1)) != F.substring(u, p + 1, F.lit(1))),
                    lambda p: found("swapped", _key("whole", swapped(p)))))).alias("_")).select("unknown", "_.*")
    index = known.select("known", F.explode(F.concat(
        F.array(_key("whole", k)), F.transform(_places(k), lambda p: _key("shorter", _without(k, p))),
        F.transform(_places(k), lambda p: _key("at", _without(k, p), p)))).alias("key"))
    # Leaving out the same digit of equal ids, or swapping the last digit with nothing, is no error.
    error = (F.col("error") == "equal") | (F.col("unknown") != F.col("known"))
    # Spelled out, an id takes many times the room that Spark expects, so neither side may be broadcast.
    return asked.join(index.hint("merge"), "key").where(error).select("unknown", "known", "error").distinct()


def tax_id_corrections(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ledger persons meant by custodian tax ids that match nobody, with the kind of typing error.

    Only digits are compared.  Persons who share a tax id give a row each.
    """
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    holders = (unknown_custodian_holders(spark, data_dir, rules).groupBy("tax_id").agg(F.sum("lines").alias("lines"))
               .withColumn("unknown", digits("tax_id")).where("unknown != ''"))
    persons = (LedgerTables.from_parquet(spark, data_dir).persons
               .select("person_id", strip_ws("tax_id").alias("known_tax_id"), "name")
               .withColumn("known", digits("known_tax_id")).where("known != ''"))
    pairs = one_error_apart(holders.select("unknown").distinct(), persons.select("known").distinct())
    return (holders.join(pairs, "unknown").join(persons, "known")
            .select("tax_id", "person_id", "known_tax_id", "name", "error", "lines"))


TAX_ID_CORRECTIONS_SQL = f"""
WITH u AS (SELECT tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS a, CAST(sum(lines) AS BIGINT) AS lines
    FROM ({UNKNOWN_CUSTODIAN_HOLDERS_SQL}) GROUP BY ALL),
  k AS (SELECT person_id, {ws("tax_id")} AS known_tax_id, name, regexp_replace(tax_id, '[^0-9]', '', 'g') AS b FROM persons)
SELECT tax_id, person_id, known_tax_id, name, CASE WHEN a = b THEN 'equal' WHEN length(a) < length(b) THEN 'missing'
    WHEN length(a) > length(b) THEN 'extra' WHEN levenshtein(a, b) = 1 THEN 'replaced' ELSE 'swapped' END AS error, lines
FROM u JOIN k ON abs(length(a) - length(b)) <= 1 AND damerau_levenshtein(a, b) <= 1
WHERE a <> '' AND b <> ''"""
