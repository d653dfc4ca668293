"""Business rules of the reconciliation, gathered in one frozen object.

Every rule that the daily job applies (feed prefixes, the house account, the
fund processing groups, codes and clients left out of the ledger) is a field
here, so a deployment changes values without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Rules:
    # Depository participant prefix of the manager's own files.
    manager_prefix: str = "47310"
    # Depository participant prefix of the fund administrator's files.
    funds_prefix: str = "52806"
    # The manager's own (house) account at the depository.
    house_account: str = "47310003"
    # Processing groups whose clients are funds.
    fund_groups: tuple[int, ...] = (7, 8, 14, 15, 23)
    # Security type names containing any of these (case ignored) are government bonds.
    government_type_patterns: tuple[str, ...] = ("LFT", "NTN", "LTN")
    # Generic ledger codes of government securities, left out of the ledger side
    # (a blank code is left out as well).
    excluded_instruments: tuple[str, ...] = ("760199", "210100", "100000")
    # Clients whose custody is held elsewhere.
    excluded_clients: tuple[int, ...] = (520411, 459, 187, 455, 6781, 6782, 488, 305, 306)
    # Live securities of this type leave the ledger side.
    excluded_ledger_type: str = "CDCA"
    # Fund quota instrument type, left out of most reports.
    fund_quota_type: str = "CFF"


DEFAULT_RULES = Rules()

# Default dates of the bundled example span: the run date of the daily job,
# the snapshot date it reconciles, and the business-day span of backfills.
DEFAULT_RUN_DATE = date(2026, 11, 19)
DEFAULT_AS_OF = date(2026, 11, 18)
DEFAULT_FIRST_AS_OF = date(2026, 11, 9)
DEFAULT_LAST_AS_OF = date(2026, 11, 20)
