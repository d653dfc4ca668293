"""Reference SQL (DuckDB dialect) for the single-day queries, used as a test oracle.

Each constant is one self-contained statement over views named like the input
tables, for the default dates.  It is written independently of the Spark code,
with window functions and ordered aggregates, so that comparing the two checks
the Spark plans.
"""

from __future__ import annotations

from posrecon.rules import DEFAULT_AS_OF, DEFAULT_RULES, DEFAULT_RUN_DATE

AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"
RUN_DATE = f"DATE '{DEFAULT_RUN_DATE.isoformat()}'"
R = DEFAULT_RULES
MGR = f"'{R.manager_prefix}'"
FUNDS = f"'{R.funds_prefix}'"


def ws(e: str) -> str:
    return f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"


def txt(i: int) -> str:
    return f"NULLIF({ws(f'f[{i + 1}]')}, '')"


def clean_tax(e: str) -> str:
    return f"NULLIF({ws(f'translate({e}, {chr(39)}.,-/{chr(39)}, {chr(39)}{chr(39)})')}, '')"


QTY_RE = "'^-?[0-9]+(,[0-9]+)?$'"


def qty_ok(e: str) -> str:
    return f"({e} = '' OR regexp_matches({e}, {QTY_RE}))"


def qty(e: str) -> str:
    return f"CASE WHEN regexp_matches({e}, {QTY_RE}) THEN CAST(replace({e}, ',', '.') AS DECIMAL(24,8)) END"


def date8(e: str) -> str:
    return f"CASE WHEN regexp_matches({e}, '^[0-9]{{8}}$') THEN CAST(try_strptime({e}, '%Y%m%d') AS DATE) END"


def _files(table: str, kind: str, ext: str) -> str:
    pat = f"'^([0-9]{{5}})_([0-9]{{6}})_{kind}_([0-9]+){ext}$'"
    return f"""SELECT file_name, line_no, line,
      regexp_extract(file_name, {pat}, 1) AS prefix,
      CAST(try_strptime('20' || regexp_extract(file_name, {pat}, 2), '%Y%m%d') AS DATE) AS as_of,
      CAST(regexp_extract(file_name, {pat}, 3) AS INTEGER) AS volume,
      string_split(line, ';') AS f
    FROM {table} WHERE regexp_matches(file_name, {pat})"""


GOV = " OR ".join(f"upper(t.type_name) LIKE '%{p}%'" for p in R.government_type_patterns)
EXCL_CODES = ", ".join(f"'{c}'" for c in R.excluded_instruments)
EXCL_CLIENTS = ", ".join(str(c) for c in R.excluded_clients)
FUND_GROUPS = ", ".join(str(g) for g in R.fund_groups)

CTES = {
    "custody_files": _files("custody_lines", "DPOSICAOCUSTODIA", r"\.CETIP"),
    "custody_checked": f"""SELECT *, CASE WHEN len(f) < 14 THEN 'too_few_fields'
        WHEN NOT {qty_ok(ws('f[14]'))} THEN 'bad_quantity' END AS reason
      FROM custody_files WHERE as_of IS NOT NULL""",
    "custody_rows": f"""SELECT file_name, line_no, prefix, as_of, volume, {txt(0)} AS short_name,
        {txt(1)} AS account, {txt(3)} AS instrument_type, {txt(4)} AS instrument,
        {date8(ws('f[9]'))} AS issue_date, {date8(ws('f[10]'))} AS maturity_date,
        {qty(ws('f[14]'))} AS quantity
      FROM custody_checked WHERE reason IS NULL""",
    "holder_files": _files("holder_lines", "DPOSCUSTANALITICO", r"\.SIC"),
    "holder_bounds": "SELECT file_name, min(line_no) AS fn, max(line_no) AS ln FROM holder_files GROUP BY file_name",
    "holder_checked": f"""SELECT h.*, CASE WHEN len(f) < 21 THEN 'too_few_fields'
        WHEN NOT {qty_ok(ws('f[12]'))} THEN 'bad_quantity' END AS reason
      FROM holder_files h JOIN holder_bounds b USING (file_name)
      WHERE h.as_of IS NOT NULL AND h.line_no > b.fn AND h.line_no < b.ln""",
    "holder_rows": f"""SELECT file_name, line_no, prefix, as_of, volume, {clean_tax('f[5]')} AS tax_id,
        {txt(5)} AS holder_name, {txt(7)} AS instrument_type, {txt(8)} AS instrument,
        {qty(ws('f[12]'))} AS quantity, {txt(1)} AS client_account, f[5] AS raw_tax_id
      FROM holder_checked WHERE reason IS NULL""",
    "registry_files": _files("registry_lines", "DDADOS", r"\.CETIP21-SAP"),
    "registry_checked": """SELECT *, CASE WHEN len(f) < 4 THEN 'too_few_fields' END AS reason
      FROM registry_files WHERE as_of IS NOT NULL AND line_no <> 1""",
    "registry_rows": f"""SELECT file_name, line_no, prefix, as_of, volume, {txt(0)} AS account, {txt(1)} AS name,
        f[3] AS raw_tax_id, {clean_tax('f[3]')} AS tax_id, {txt(3)} AS short_name
      FROM registry_checked WHERE reason IS NULL""",
    "quarantine": """SELECT 'custody' AS feed, file_name, line_no, reason, line FROM custody_checked WHERE reason IS NOT NULL
      UNION ALL SELECT 'holder', file_name, line_no, reason, line FROM holder_checked WHERE reason IS NOT NULL
      UNION ALL SELECT 'registry', file_name, line_no, reason, line FROM registry_checked WHERE reason IS NOT NULL""",
    "master": f"""SELECT s.security_id, {ws('s.instrument')} AS instrument, t.type_name, s.description, s.issue_date,
        s.maturity_date, s.nominal_price, s.type_id
      FROM securities s JOIN (SELECT type_id, {ws('type_name')} AS type_name FROM security_types) t USING (type_id)
      WHERE {ws('s.instrument')} IS NOT NULL AND {ws('s.instrument')} <> '' AND NOT ({GOV})""",
    "live": f"SELECT * FROM master WHERE maturity_date > {RUN_DATE}",
    "ledger_pos": f"""SELECT p.client_id, p.security_id, p.maturity_date, min(pe.name) AS name,
        min({ws('pe.tax_id')}) AS tax_id, min(s.description) AS description, min(s.type_id) AS type_id,
        min({ws('s.instrument')}) AS instrument,
        CAST(sum(coalesce(p.quantity, 0)) AS DECIMAL(24,8)) AS quantity
      FROM position_history p JOIN securities s USING (security_id)
      JOIN persons pe ON pe.person_id = p.client_id
      WHERE p.position_date = {AS_OF}
        AND {ws('s.instrument')} IS NOT NULL AND {ws('s.instrument')} NOT IN ('', {EXCL_CODES})
        AND p.client_id NOT IN ({EXCL_CLIENTS})
        AND {ws('s.instrument')} NOT IN (SELECT instrument FROM live WHERE type_name = '{R.excluded_ledger_type}')
      GROUP BY p.client_id, p.security_id, p.maturity_date""",
    "mgr_custody": f"SELECT * FROM custody_rows WHERE prefix = {MGR} AND as_of = {AS_OF}",
    "fund_custody": f"SELECT * FROM custody_rows WHERE prefix = {FUNDS} AND as_of = {AS_OF}",
    "reg_clean": f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raw_tax_id
        ORDER BY volume, line_no, file_name) AS rn FROM registry_rows WHERE as_of = {AS_OF})
      WHERE rn = 1""",
    "reg_short": """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY short_name
        ORDER BY volume, line_no, file_name) AS rn FROM reg_clean WHERE short_name IS NOT NULL) WHERE rn = 1""",
    "fund_pos": f"""SELECT c.*, r.name AS fund_name, r.tax_id FROM fund_custody c
      LEFT JOIN reg_short r ON c.short_name = r.short_name
      WHERE c.instrument_type IS DISTINCT FROM '{R.fund_quota_type}'""",
    "holder_day": f"SELECT * FROM holder_rows WHERE prefix = {MGR} AND as_of = {AS_OF}",
    "holder_pos": f"SELECT * FROM holder_day WHERE instrument_type IS DISTINCT FROM '{R.fund_quota_type}'",
    "cust_tot": """SELECT instrument, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(24,8)) AS custodian_qty
      FROM (SELECT instrument, quantity FROM mgr_custody UNION ALL SELECT instrument, quantity FROM fund_pos)
      WHERE instrument IS NOT NULL GROUP BY instrument""",
    "led_tot": "SELECT instrument, CAST(sum(quantity) AS DECIMAL(24,8)) AS ledger_qty FROM ledger_pos GROUP BY instrument",
    "recon": """SELECT coalesce(c.instrument, l.instrument) AS instrument, c.custodian_qty, l.ledger_qty,
        CAST(coalesce(c.custodian_qty, 0) - coalesce(l.ledger_qty, 0) AS DECIMAL(25,8)) AS diff
      FROM cust_tot c FULL JOIN led_tot l ON c.instrument = l.instrument""",
    "cust_attr": """SELECT instrument,
        first(instrument_type ORDER BY src, volume, line_no, file_name) FILTER (WHERE instrument_type IS NOT NULL) AS custodian_type,
        first(issue_date ORDER BY src, volume, line_no, file_name) FILTER (WHERE issue_date IS NOT NULL) AS issue_date,
        first(maturity_date ORDER BY src, volume, line_no, file_name) FILTER (WHERE maturity_date IS NOT NULL) AS custodian_maturity
      FROM (SELECT instrument, instrument_type, issue_date, maturity_date, 0 AS src, volume, line_no, file_name FROM mgr_custody
            UNION ALL SELECT instrument, instrument_type, issue_date, maturity_date, 1, volume, line_no, file_name FROM fund_pos)
      WHERE instrument IS NOT NULL GROUP BY instrument""",
    "led_attr": f"""SELECT instrument,
        first(short ORDER BY client_id, security_id, maturity_date NULLS LAST) FILTER (WHERE short IS NOT NULL) AS asset_name,
        first(maturity_date ORDER BY client_id, security_id, maturity_date NULLS LAST) FILTER (WHERE maturity_date IS NOT NULL) AS ledger_maturity
      FROM (SELECT *, CASE WHEN regexp_matches(description, '(?s)^.+-')
                 THEN {ws("regexp_extract(description, '(?s)^(.+)-', 1)")} ELSE description END AS short FROM ledger_pos)
      GROUP BY instrument""",
    "inst_dim": """SELECT r.instrument, ca.custodian_type, ca.issue_date, ca.custodian_maturity, la.asset_name, la.ledger_maturity
      FROM recon r LEFT JOIN cust_attr ca USING (instrument) LEFT JOIN led_attr la USING (instrument)""",
    "fund_cli": f"""SELECT p.client_id, {ws('pe.tax_id')} AS tax_id FROM portfolios p JOIN persons pe ON pe.person_id = p.client_id
      WHERE p.group_id IN ({FUND_GROUPS}) AND p.active = 1""",
    "active_cli": f"""SELECT p.client_id, p.name, {ws('pe.tax_id')} AS tax_id FROM portfolios p
      JOIN persons pe ON pe.person_id = p.client_id WHERE p.active = 1""",
    "client_side": """SELECT DISTINCT tax_id, client_id FROM (SELECT tax_id, client_id FROM ledger_pos
        UNION ALL SELECT tax_id, client_id FROM fund_cli) WHERE tax_id IS NOT NULL AND tax_id <> ''""",
    "names": """SELECT tax_id, first(nm ORDER BY src, volume, line_no, file_name) FILTER (WHERE nm IS NOT NULL) AS holder_name
      FROM (SELECT tax_id, holder_name AS nm, 0 AS src, volume, line_no, file_name FROM holder_day
            UNION ALL SELECT tax_id, fund_name, 1, volume, line_no, file_name FROM fund_pos)
      WHERE tax_id IS NOT NULL AND tax_id <> '' GROUP BY tax_id""",
    "active_tax": """SELECT tax_id, min(client_id) AS min_active FROM active_cli
      WHERE tax_id IS NOT NULL AND tax_id <> '' GROUP BY tax_id""",
    "holder_dim": """SELECT c.tax_id, c.client_id, n.holder_name FROM client_side c LEFT JOIN names n USING (tax_id)
        WHERE c.tax_id IN (SELECT tax_id FROM active_tax)
      UNION ALL
      SELECT n.tax_id, a.min_active, n.holder_name FROM names n JOIN active_tax a USING (tax_id)
        WHERE n.tax_id NOT IN (SELECT tax_id FROM client_side)""",
    "fb_cust": """SELECT tax_id, instrument, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(24,8)) AS custodian_qty
      FROM fund_pos WHERE tax_id IS NOT NULL AND instrument IS NOT NULL GROUP BY tax_id, instrument""",
    "fb_led": """SELECT tax_id, instrument, CAST(sum(quantity) AS DECIMAL(24,8)) AS ledger_qty FROM ledger_pos
      WHERE tax_id IN (SELECT tax_id FROM fb_cust) GROUP BY tax_id, instrument""",
    "fb_pairs": """SELECT coalesce(c.tax_id, l.tax_id) AS tax_id, coalesce(c.instrument, l.instrument) AS instrument,
        c.custodian_qty, l.ledger_qty,
        CAST(coalesce(c.custodian_qty, 0) - coalesce(l.ledger_qty, 0) AS DECIMAL(25,8)) AS diff
      FROM fb_cust c FULL JOIN fb_led l ON c.tax_id = l.tax_id AND c.instrument = l.instrument""",
    "fb_holder": """SELECT tax_id, min(client_id) AS client_id, first(holder_name ORDER BY client_id) AS holder_name
      FROM holder_dim GROUP BY tax_id""",
    "fund_breaks_pre": """SELECT p.tax_id, p.instrument, h.holder_name, h.client_id, d.asset_name, d.issue_date,
        d.custodian_maturity, d.ledger_maturity, p.custodian_qty, p.ledger_qty, p.diff, d.custodian_type
      FROM fb_pairs p LEFT JOIN fb_holder h USING (tax_id) LEFT JOIN inst_dim d USING (instrument)
      WHERE p.diff <> 0""",
    "mb_cust": """SELECT tax_id, instrument, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(24,8)) AS custodian_qty
      FROM holder_pos WHERE tax_id IS NOT NULL AND instrument IS NOT NULL GROUP BY tax_id, instrument""",
    "mb_led": """SELECT tax_id, instrument, CAST(sum(quantity) AS DECIMAL(24,8)) AS ledger_qty FROM ledger_pos
      WHERE tax_id IS NOT NULL GROUP BY tax_id, instrument""",
    "mb_pairs": """SELECT coalesce(c.tax_id, l.tax_id) AS tax_id, coalesce(c.instrument, l.instrument) AS instrument,
        c.custodian_qty, l.ledger_qty,
        CAST(coalesce(c.custodian_qty, 0) - coalesce(l.ledger_qty, 0) AS DECIMAL(25,8)) AS diff
      FROM mb_cust c FULL JOIN mb_led l ON c.tax_id = l.tax_id AND c.instrument = l.instrument""",
    "led_names": "SELECT client_id, min(name) AS lname FROM ledger_pos GROUP BY client_id",
    "live_type": "SELECT instrument, first(type_name ORDER BY security_id) AS instrument_type FROM live GROUP BY instrument",
    "managed_pre": """SELECT p.tax_id, p.instrument, h.client_id, coalesce(h.holder_name, ln.lname) AS holder_name,
        lt.instrument_type, d.asset_name, d.issue_date, d.custodian_maturity, d.ledger_maturity,
        p.ledger_qty, p.custodian_qty, p.diff
      FROM mb_pairs p LEFT JOIN holder_dim h USING (tax_id) LEFT JOIN led_names ln ON ln.client_id = h.client_id
      LEFT JOIN live_type lt USING (instrument) LEFT JOIN inst_dim d USING (instrument)
      WHERE p.diff <> 0 AND (h.client_id IS NULL OR h.client_id NOT IN (SELECT client_id FROM fund_cli))""",
    "held": f"SELECT DISTINCT security_id FROM position_history WHERE position_date = {AS_OF}",
    "mac": f"""SELECT r.instrument, s.security_id, d.asset_name,
        r.instrument IN (SELECT instrument FROM managed_pre) AS in_managed,
        r.instrument IN (SELECT instrument FROM fund_breaks_pre) AS in_fund,
        r.ledger_qty, s.issue_date, s.maturity_date, s.nominal_price,
        CAST(CAST(s.nominal_price AS DECIMAL(18,8)) * CAST(r.ledger_qty AS DECIMAL(20,8)) AS DECIMAL(38,11)) AS notional
      FROM recon r JOIN securities s ON {ws('s.instrument')} = r.instrument
      JOIN held h ON h.security_id = s.security_id
      LEFT JOIN inst_dim d ON d.instrument = r.instrument
      WHERE r.ledger_qty IS NOT NULL AND coalesce(r.custodian_qty, 0) = 0""",
}


CTES["fund_breaks_final"] = (f"SELECT * EXCLUDE (custodian_type) FROM fund_breaks_pre "
                             f"WHERE custodian_type IS DISTINCT FROM '{R.fund_quota_type}'")
CTES["managed_final"] = f"SELECT * FROM managed_pre WHERE instrument_type IS DISTINCT FROM '{R.fund_quota_type}'"
CTES["holder_q"] = """SELECT instrument, tax_id, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS quantity
      FROM holder_pos WHERE tax_id IS NOT NULL AND instrument IS NOT NULL GROUP BY instrument, tax_id"""
CTES["valued"] = """SELECT l.*, s.nominal_price,
        CAST(CAST(l.quantity AS DECIMAL(20,8)) * s.nominal_price AS DECIMAL(38,11)) AS value
      FROM ledger_pos l LEFT JOIN securities s USING (security_id)"""


def with_ctes(final: str, extra: dict[str, str] | None = None) -> str:
    """One statement: every shared step (and any ``extra`` step) as a CTE, then the final select."""
    steps = {**CTES, **(extra or {})}
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in steps.items())
    return f"WITH {body}\n{final}"


INGEST_CUSTODY_FILES_SQL = with_ctes(
    "SELECT file_name, line_no, prefix, as_of, short_name, account, instrument_type, instrument, issue_date,"
    " maturity_date, quantity FROM custody_rows")
INGEST_HOLDER_FILES_SQL = with_ctes(
    "SELECT file_name, line_no, prefix, as_of, tax_id, holder_name, instrument_type, instrument, quantity"
    " FROM holder_rows")
INGEST_REGISTRY_FILES_SQL = with_ctes(
    "SELECT file_name, line_no, as_of, volume, account, name, raw_tax_id, tax_id, short_name FROM registry_rows")
FEED_QUARANTINE_SQL = with_ctes("SELECT * FROM quarantine")
LIVE_SECURITIES_SQL = with_ctes(
    "SELECT security_id, instrument, type_name, description, issue_date, maturity_date FROM live")
FUND_CLIENTS_SQL = with_ctes("SELECT * FROM fund_cli")
ACTIVE_CLIENTS_SQL = with_ctes("SELECT * FROM active_cli")
LEDGER_POSITIONS_SQL = with_ctes("SELECT * FROM ledger_pos")
FUND_CUSTODY_POSITIONS_SQL = with_ctes(
    "SELECT file_name, line_no, short_name, account, instrument_type, instrument, issue_date, maturity_date,"
    " quantity, fund_name, tax_id FROM fund_pos")
HOLDER_CUSTODY_POSITIONS_SQL = with_ctes(
    "SELECT file_name, line_no, tax_id, holder_name, instrument_type, instrument, quantity FROM holder_pos")
FUND_REGISTRY_CLEAN_SQL = with_ctes(
    "SELECT raw_tax_id, tax_id, account, name, short_name, file_name, line_no FROM reg_clean")
CUSTODIAN_INSTRUMENT_TOTALS_SQL = with_ctes("SELECT * FROM cust_tot")
INSTRUMENT_RECONCILIATION_SQL = with_ctes("SELECT * FROM recon")
INSTRUMENT_BREAKS_SQL = with_ctes("SELECT * FROM recon WHERE diff <> 0")
INSTRUMENT_DIMENSION_SQL = with_ctes("SELECT * FROM inst_dim")
HOLDER_DIMENSION_SQL = with_ctes("SELECT * FROM holder_dim")
FUND_BREAKS_SQL = with_ctes(
    f"SELECT * EXCLUDE (custodian_type) FROM fund_breaks_pre WHERE custodian_type IS DISTINCT FROM '{R.fund_quota_type}'")
MANAGED_BREAKS_SQL = with_ctes(
    f"SELECT * FROM managed_pre WHERE instrument_type IS DISTINCT FROM '{R.fund_quota_type}' ORDER BY instrument, client_id")
HOUSE_ACCOUNT_POSITIONS_SQL = with_ctes(
    "SELECT file_name, line_no, account, instrument_type, instrument, issue_date, maturity_date, quantity"
    f" FROM mgr_custody WHERE account = '{R.house_account}' AND instrument_type IS DISTINCT FROM '{R.fund_quota_type}'")
MISSING_AT_CUSTODIAN_SQL = with_ctes(
    "SELECT instrument, security_id, asset_name, in_managed, in_fund, ledger_qty, issue_date, maturity_date,"
    " nominal_price, notional FROM mac")
MISSING_IN_LEDGER_SQL = with_ctes(
    "SELECT r.instrument, d.custodian_type AS instrument_type, d.issue_date, d.custodian_maturity AS maturity_date"
    " FROM recon r LEFT JOIN inst_dim d USING (instrument)"
    " WHERE r.custodian_qty IS NOT NULL AND coalesce(r.ledger_qty, 0) = 0"
    f" AND d.custodian_type IS DISTINCT FROM '{R.fund_quota_type}'")
