"""Single-day queries of the reconciliation and the daily job.

Each function takes the session, the folder holding the input tables and the
job's parameters, and returns a DataFrame.  Dates default to the bundled
example span; the run date defaults to the business day after ``as_of``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posrecon.functions.scalar import plain_decimal, render_flag
from posrecon.operators import custody, ledger, reconcile
from posrecon.plans import reports
from posrecon.plans.inputs import ReconInputs
from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEFAULT_RUN_DATE, Rules
from posrecon.scope import Scope
from posrecon.sources.tables import Tables


def inputs_for_day(spark: SparkSession, data_dir: str, as_of: date, run_date: date | None = None,
                   rules: Rules = DEFAULT_RULES, persist: bool = False) -> ReconInputs:
    return ReconInputs(Tables.from_parquet(spark, data_dir), Scope.day(as_of, run_date), rules, persist)


def shared_inputs_for_day(spark: SparkSession, data_dir: str, as_of: date, run_date: date | None = None,
                          rules: Rules = DEFAULT_RULES) -> ReconInputs:
    """Inputs for a report that reads them in several branches.

    The parsed feeds, ledger positions, comparison and dimensions are built
    once, independent ones side by side, and checkpointed, so the report's
    plan reads each of them once instead of re-parsing the feeds per branch.
    """
    return inputs_for_day(spark, data_dir, as_of, run_date, rules, persist="checkpoint").prepare()


def _drop_as_of(df: DataFrame) -> DataFrame:
    return df.drop("as_of")


def live_securities(spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Securities live at the run date, without government bonds and blank codes, with type name."""
    t = Tables.from_parquet(spark, data_dir).ledger
    return (ledger.live_securities(t.securities, t.security_types, run_date, rules)
            .select("security_id", "instrument", "type_name", "description", "issue_date", "maturity_date"))


def fund_clients(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active clients of the fund processing groups with their tax ids."""
    t = Tables.from_parquet(spark, data_dir).ledger
    return ledger.fund_clients(t.portfolios, t.persons, rules)


def active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active clients with name and tax id."""
    t = Tables.from_parquet(spark, data_dir).ledger
    return ledger.active_clients(t.portfolios, t.persons)


def ledger_positions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                     run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One day's ledger positions per client, security and maturity, exclusions applied."""
    return _drop_as_of(inputs_for_day(spark, data_dir, as_of, run_date, rules).ledger_positions)


def fund_custody_positions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One day's fund custody lines with fund name and tax id from the registry, quotas removed."""
    inp = inputs_for_day(spark, data_dir, as_of, rules=rules)
    return inp.fund_positions.select("file_name", "line_no", "short_name", "account", "instrument_type",
                                     "instrument", "issue_date", "maturity_date", "quantity",
                                     "fund_name", "tax_id")


def holder_custody_positions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One day's custodian holder positions without fund quotas."""
    inp = inputs_for_day(spark, data_dir, as_of, rules=rules)
    return inp.holder_positions.select("file_name", "line_no", "tax_id", "holder_name", "instrument_type",
                                       "instrument", "quantity")


def fund_registry_clean(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One day's registry reduced to one entry per raw tax id, as the reconciliation uses it."""
    inp = inputs_for_day(spark, data_dir, as_of, rules=rules)
    return custody.fund_registry_clean(inp.registry_rows).select(
        "raw_tax_id", "tax_id", "account", "name", "short_name", "file_name", "line_no")


def custodian_instrument_totals(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Custodian quantity per instrument over the manager's account file and the fund file."""
    return _drop_as_of(inputs_for_day(spark, data_dir, as_of, rules=rules).custodian_totals)


def instrument_reconciliation(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                              run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Custodian against ledger totals per instrument, agreeing instruments included."""
    return _drop_as_of(inputs_for_day(spark, data_dir, as_of, run_date, rules).instrument_recon)


def instrument_breaks(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                      run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Instruments whose custodian and ledger totals differ, exactly."""
    inp = inputs_for_day(spark, data_dir, as_of, run_date, rules)
    return _drop_as_of(reconcile.nonzero_breaks(inp.instrument_recon))


def instrument_dimension(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                         run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Custodian type and dates and ledger short name and maturity per reconciled instrument."""
    return _drop_as_of(inputs_for_day(spark, data_dir, as_of, run_date, rules).instrument_dim)


def holder_dimension(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                     run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active holders' tax ids paired with ledger client ids and a custodian name."""
    inp = inputs_for_day(spark, data_dir, as_of, run_date, rules, persist="checkpoint")
    # Read in several branches of the dimension, so built once.
    inp.prepare((("manager_holder_rows", "ledger_positions"), ("fund_positions",)))
    return _drop_as_of(inp.holder_dim)


def fund_breaks(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fund holdings where custodian and ledger differ, per fund tax id and instrument."""
    return _drop_as_of(reports.fund_breaks(shared_inputs_for_day(spark, data_dir, as_of, run_date, rules)))


def managed_breaks(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                   run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Managed-portfolio holdings where the holder file and the ledger differ, ordered by instrument, client."""
    df = reports.managed_breaks(shared_inputs_for_day(spark, data_dir, as_of, run_date, rules))
    return _drop_as_of(df).orderBy("instrument", "client_id")


def house_account_positions(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What the custodian still holds in the house account, fund quotas excluded."""
    return _drop_as_of(reports.house_account_positions(inputs_for_day(spark, data_dir, as_of, rules=rules)))


def missing_at_custodian(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                         run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger assets the custodian does not hold, per held security, with nominal value."""
    return _drop_as_of(reports.missing_at_custodian(shared_inputs_for_day(spark, data_dir, as_of, run_date, rules)))


def missing_in_ledger(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                      run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Custodian assets the ledger does not carry."""
    return _drop_as_of(reports.missing_in_ledger(inputs_for_day(spark, data_dir, as_of, run_date, rules)))


def text_values(df: DataFrame) -> dict[str, Column]:
    """Every column as text: 'Sim'/'Não' flags, ``yyyy-MM-dd`` dates and plain decimals without trailing zeros.

    Missing values stay null.
    """
    text = {}
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            text[f.name] = F.when(c.isNotNull(), render_flag(c))
        elif isinstance(f.dataType, T.DecimalType):
            text[f.name] = plain_decimal(c)
        elif isinstance(f.dataType, T.DateType):
            text[f.name] = F.date_format(c, "yyyy-MM-dd")
        else:
            text[f.name] = c.cast("string")
    return text


def render_report(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every value as text for a spreadsheet, 'NA' for missing ones; the columns in ``keep`` stay as they are."""
    return df.select(*[F.col(n) if n in keep else F.coalesce(v, F.lit("NA")).alias(n) for n, v in text_values(df).items()])


def missing_at_custodian_rendered(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                                  run_date: date | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The missing-at-custodian report as text, in the column order of the export."""
    df = missing_at_custodian(spark, data_dir, as_of, run_date, rules)
    return render_report(df.select("instrument", "asset_name", "in_managed", "in_fund", "ledger_qty",
                                   "security_id", "issue_date", "maturity_date", "nominal_price", "notional"))
