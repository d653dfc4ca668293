"""The shared inputs of a reconciliation over a scope of dates.

Each input is built once, lazily, and reused by every report of the run:
parsed feeds, the ledger positions, the instrument comparison and the two
dimensions.  ``persist`` decides how the ones reused by several reports are
kept, so a run of several reports reads the feeds and the ledger once:

* ``False``: not kept; every branch of a plan rebuilds them (fine for a
  query that uses each input once).
* ``True`` or ``"cache"``: kept in executor memory and disk until
  :meth:`ReconInputs.release`, for jobs that write their results before
  returning.
* ``"checkpoint"``: written once to the session's checkpoint directory when
  first used, which cuts their lineage and survives lost executors.  For
  queries that return a lazy DataFrame reading an input in several branches,
  since nothing has to be released.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrecon.operators import custody, dimensions, ledger, reconcile
from posrecon.rules import DEFAULT_RULES, Rules
from posrecon.session import ensure_checkpoint_dir
from posrecon.scope import Scope
from posrecon.sources import feeds
from posrecon.sources.tables import Tables


class ReconInputs:
    def __init__(self, tables: Tables, scope: Scope, rules: Rules = DEFAULT_RULES, persist: bool | str = False,
                 parsed: dict[str, DataFrame] | None = None):
        self.tables = tables
        self.scope = scope
        self.rules = rules
        self._persist = persist
        self._persisted: list[DataFrame] = []
        # Feed rows that are parsed already, by the name of the property they stand for.
        self.__dict__.update(parsed or {})

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._persist == "checkpoint":
            ensure_checkpoint_dir(df.sparkSession)
            return df.checkpoint(eager=True)
        if self._persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return df

    # Shared inputs in the order they can be built: each wave only reads the
    # waves before it, so the inputs of one wave are built side by side.
    WAVES = (("custody_rows", "manager_holder_rows", "ledger_positions"),
             ("fund_positions",),
             ("instrument_view", "holder_dim"))

    def prepare(self, waves: tuple[tuple[str, ...], ...] = WAVES) -> "ReconInputs":
        """Build the shared inputs now, running the independent ones as concurrent Spark jobs.

        Useful with ``persist="checkpoint"``, where building an input runs a
        job; with the other modes inputs stay lazy and this only plans them.
        """
        with ThreadPoolExecutor(max_workers=max(len(w) for w in waves)) as pool:
            for wave in waves:
                list(pool.map(lambda name: getattr(self, name), wave))
        return self

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """What several reports have in common: built by the first that asks for it and kept for the others."""
        if name not in self.__dict__:
            self.__dict__[name] = self._keep(build())
        return self.__dict__[name]

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # --- feeds ------------------------------------------------------------
    @cached_property
    def custody_rows(self) -> DataFrame:
        rows, _ = feeds.parse_custody(self.tables.feeds.custody_lines, self.scope.dates,
                                      [self.rules.manager_prefix, self.rules.funds_prefix])
        return self._keep(rows)

    @property
    def manager_custody_rows(self) -> DataFrame:
        return self.custody_rows.where(F.col("prefix") == self.rules.manager_prefix)

    @property
    def fund_custody_rows(self) -> DataFrame:
        return self.custody_rows.where(F.col("prefix") == self.rules.funds_prefix)

    @cached_property
    def registry_rows(self) -> DataFrame:
        rows, _ = feeds.parse_registry(self.tables.feeds.registry_lines, self.scope.dates)
        return rows

    @cached_property
    def manager_holder_rows(self) -> DataFrame:
        rows, _ = feeds.parse_holder(self.tables.feeds.holder_lines, self.scope.dates,
                                     [self.rules.manager_prefix])
        return self._keep(rows)

    @cached_property
    def fund_positions(self) -> DataFrame:
        return self._keep(custody.fund_custody_positions(self.fund_custody_rows, self.registry_rows, self.rules))

    @property
    def holder_positions(self) -> DataFrame:
        return custody.holder_custody_positions(self.manager_holder_rows, self.rules)

    # --- ledger -----------------------------------------------------------
    @property
    def ledger_tables(self):
        return self.tables.ledger

    @cached_property
    def ledger_positions(self) -> DataFrame:
        t = self.ledger_tables
        return self._keep(ledger.ledger_positions(t.position_history, t.securities, t.persons,
                                                  t.security_types, self.scope, self.rules))

    @cached_property
    def security_master(self) -> DataFrame:
        t = self.ledger_tables
        return ledger.security_master(t.securities, t.security_types, self.rules)

    @cached_property
    def fund_clients(self) -> DataFrame:
        t = self.ledger_tables
        return ledger.fund_clients(t.portfolios, t.persons, self.rules)

    @cached_property
    def active_clients(self) -> DataFrame:
        t = self.ledger_tables
        return ledger.active_clients(t.portfolios, t.persons)

    # --- comparisons and dimensions --------------------------------------
    @cached_property
    def custodian_totals(self) -> DataFrame:
        return reconcile.custodian_instrument_totals(self.manager_custody_rows, self.fund_positions)

    @cached_property
    def instrument_view(self) -> DataFrame:
        """Comparison and descriptions per (as_of, instrument), from one full join of two aggregates."""
        return self._keep(dimensions.instrument_view(
            dimensions.custodian_instrument_view(self.manager_custody_rows, self.fund_positions),
            dimensions.ledger_instrument_view(self.ledger_positions)))

    @property
    def instrument_recon(self) -> DataFrame:
        return self.instrument_view.select("as_of", "instrument", "custodian_qty", "ledger_qty", "diff")

    @property
    def instrument_dim(self) -> DataFrame:
        return self.instrument_view.select("as_of", "instrument", "custodian_type", "issue_date",
                                           "custodian_maturity", "asset_name", "ledger_maturity")

    @cached_property
    def holder_dim(self) -> DataFrame:
        return self._keep(dimensions.holder_dimension(self.ledger_positions, self.fund_clients,
                                                      self.active_clients, self.manager_holder_rows,
                                                      self.fund_positions, self.scope.as_of_values()))

    @cached_property
    def live_types(self) -> DataFrame:
        """Type name of the live security with the lowest id, per (as_of, instrument).

        Built from the security master alone (replicated over the scope's
        dates, a bounded calendar), so it never re-plans the comparisons.
        """
        m = self.security_master.select("instrument", "security_id", "type_name", "nominal_price", "maturity_date")
        if self.scope.run_date is not None and self.scope.dates is not None and len(self.scope.dates) == 1:
            m = m.withColumn("as_of", F.lit(self.scope.dates[0]))
        else:
            m = m.withColumn("as_of", F.explode(self.scope.as_of_values()))
        return (m.where(F.col("maturity_date") > self.scope.run_date_of("as_of"))
                .groupBy("as_of", "instrument")
                .agg(F.min_by(F.struct(F.col("type_name").alias("instrument_type"),
                                       F.col("nominal_price").alias("price")), "security_id").alias("_t"))
                .select("as_of", "instrument", "_t.instrument_type", "_t.price"))

    def live_type(self, keys: DataFrame | None = None) -> DataFrame:
        """Live type per (as_of, instrument); ``keys`` is accepted for call-site clarity only."""
        return self.live_types.select("as_of", "instrument", "instrument_type")
