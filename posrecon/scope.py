"""Which snapshot dates a job covers, and the run date each is judged at.

Every operator is keyed by ``as_of``, so one plan reconciles one day or a
whole span in a single pass: a span does not loop over days.  The run date
decides which securities are live; by default it is the business day after
each ``as_of``, as in the daily job.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from posrecon.functions.scalar import business_days, next_business_day


@dataclass(frozen=True)
class Scope:
    dates: tuple[date, ...] | None
    run_date: date | None = None

    @classmethod
    def every_date(cls) -> "Scope":
        """Every date present in the data."""
        return cls(None)

    @classmethod
    def day(cls, as_of: date, run_date: date | None = None) -> "Scope":
        return cls((as_of,), run_date)

    @classmethod
    def span(cls, first: date, last: date) -> "Scope":
        return cls(tuple(business_days(first, last)))

    def run_date_of(self, as_of: Column | str = "as_of") -> Column:
        """Run date as a column: the fixed one, else the next business day of ``as_of``."""
        if self.run_date is not None:
            return F.lit(self.run_date)
        return next_business_day(as_of)

    def as_of_values(self) -> Column:
        """The scope's dates as an array literal, for replicating undated rows per date."""
        if self.dates is None:
            raise ValueError("this step needs an explicit list of dates")
        return F.array(*[F.lit(d) for d in self.dates])
