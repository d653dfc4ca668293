"""Position reconciliation between an asset manager's ledger and its custodian, on Spark.

The package reads the manager's ledger tables and the custodian's daily feeds
(account-level position files, the fund registry and the analytical holder
files), normalises identifiers, quantities and dates, and compares both sides
by instrument and by holder.  Every step is a lazy DataFrame transformation,
so Catalyst plans the whole reconciliation and Spark distributes it.
"""

from posrecon.rules import Rules

__all__ = ["Rules"]
__version__ = "0.1.0"
