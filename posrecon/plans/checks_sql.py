"""Reference SQL (DuckDB dialect) for the quality, analytics, feed-check, change and relay queries.

Used as test oracles, like the single-day reference SQL they build on.
"""

from __future__ import annotations

from posrecon.plans.daily_sql import AS_OF, FUNDS, MGR, R, RUN_DATE, clean_tax, with_ctes, ws

EXCL_CODES = ", ".join(f"'{c}'" for c in R.excluded_instruments)
EXCL_CLIENTS = ", ".join(str(c) for c in R.excluded_clients)
CFF = f"'{R.fund_quota_type}'"
HOUSE = f"'{R.house_account}'"
FIRST_SPAN = "DATE '2026-11-09'"
LAST_SPAN = "DATE '2026-11-20'"


def plain(e: str) -> str:
    return f"regexp_replace(regexp_replace(CAST({e} AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


SECURITY_MASTER_ISSUES_SQL = f"""
WITH s AS (SELECT *, {ws('instrument')} AS code FROM securities),
shared AS (SELECT code, count(*) AS n FROM s WHERE code IS NOT NULL AND code <> '' GROUP BY code),
t AS (SELECT DISTINCT type_id FROM security_types),
f AS (SELECT s.security_id,
        (s.code IS NULL OR s.code = '') AS blank_code,
        coalesce(s.instrument IS NOT NULL AND s.instrument <> s.code, false) AS padded_code,
        coalesce(sh.n > 1, false) AS shared_code,
        t.type_id IS NULL AS unknown_type,
        coalesce(s.maturity_date <= {RUN_DATE}, true) AS matured,
        s.nominal_price IS NULL AS no_price
      FROM s LEFT JOIN shared sh USING (code) LEFT JOIN t ON t.type_id = s.type_id)
SELECT * FROM f WHERE blank_code OR padded_code OR shared_code OR unknown_type OR matured OR no_price"""

DUPLICATE_LOTS_SQL = """
SELECT position_date, client_id, security_id, quantity, maturity_date, count(*) AS copies
FROM position_history GROUP BY ALL HAVING count(*) > 1"""

LEDGER_EXCLUSION_AUDIT_SQL = with_ctes(f"""
SELECT reason, count(*) AS lots, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS quantity FROM (
  SELECT *, CASE WHEN NOT has_sec THEN 'no_security' WHEN NOT has_person THEN 'no_person'
    WHEN inst IS NULL OR inst IN ('', {EXCL_CODES}) THEN 'excluded_instrument'
    WHEN client_id IN ({EXCL_CLIENTS}) THEN 'excluded_client'
    WHEN inst IN (SELECT instrument FROM live WHERE type_name = '{R.excluded_ledger_type}') THEN 'live_cdca'
    ELSE 'kept' END AS reason FROM audit_lots) GROUP BY reason""", {"audit_lots": f"""
  SELECT l.*, s.security_id IS NOT NULL AS has_sec, {ws('s.instrument')} AS inst, pe.person_id IS NOT NULL AS has_person
  FROM position_history l LEFT JOIN securities s USING (security_id)
  LEFT JOIN persons pe ON pe.person_id = l.client_id WHERE l.position_date = {AS_OF}"""})

MATURED_POSITIONS_HELD_SQL = f"""
SELECT l.client_id, l.security_id, {ws('min(s.instrument)')} AS instrument, min(s.maturity_date) AS maturity_date,
  count(*) AS lots, CAST(sum(coalesce(l.quantity, 0)) AS DECIMAL(34,8)) AS quantity
FROM position_history l JOIN securities s USING (security_id)
WHERE l.position_date = {AS_OF} AND s.maturity_date < {AS_OF} GROUP BY l.client_id, l.security_id"""

LOT_MATURITY_CONFLICTS_SQL = f"""
SELECT l.client_id, l.security_id, l.maturity_date, s.maturity_date AS security_maturity, count(*) AS lots,
  CAST(sum(coalesce(l.quantity, 0)) AS DECIMAL(34,8)) AS quantity
FROM position_history l JOIN securities s USING (security_id)
WHERE l.position_date = {AS_OF} AND (l.maturity_date IS NULL OR l.maturity_date IS DISTINCT FROM s.maturity_date)
GROUP BY l.client_id, l.security_id, l.maturity_date, s.maturity_date"""

CUSTODIAN_INTERNAL_CONSISTENCY_SQL = with_ctes(f"""
SELECT coalesce(a.as_of, h.as_of) AS as_of, coalesce(a.instrument, h.instrument) AS instrument, a.account_total, h.holder_total,
  CAST(coalesce(a.account_total, 0) - coalesce(h.holder_total, 0) AS DECIMAL(35,8)) AS diff
FROM (SELECT as_of, instrument, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS account_total FROM custody_rows
      WHERE prefix = {MGR} AND account IS DISTINCT FROM {HOUSE} AND instrument IS NOT NULL GROUP BY as_of, instrument) a
FULL JOIN (SELECT as_of, instrument, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS holder_total FROM holder_rows
      WHERE prefix = {MGR} AND instrument IS NOT NULL GROUP BY as_of, instrument) h
  ON a.as_of = h.as_of AND a.instrument = h.instrument
WHERE coalesce(a.account_total, 0) <> coalesce(h.holder_total, 0)""")

MATURITY_MISMATCHES_SQL = with_ctes("""
SELECT instrument, custodian_maturity, ledger_maturity,
  CASE WHEN custodian_maturity IS NOT DISTINCT FROM ledger_maturity THEN 'OK' ELSE 'X' END AS maturity_check FROM inst_dim""")

INSTRUMENT_TYPE_CONFLICTS_SQL = with_ctes("""
SELECT d.instrument, d.custodian_type, lt.instrument_type AS ledger_type FROM inst_dim d LEFT JOIN live_type lt USING (instrument)
WHERE d.custodian_type IS DISTINCT FROM lt.instrument_type""")

REGISTRY_CONFLICTS_SQL = with_ctes("""
SELECT g.as_of, g.tax_id, g.registry_rows, g.accounts, g.short_names, coalesce(lost.n, 0) AS lost_short_names
FROM (SELECT as_of, tax_id, count(*) AS registry_rows, count(DISTINCT account) AS accounts,
        count(DISTINCT short_name) AS short_names FROM registry_rows WHERE tax_id IS NOT NULL GROUP BY as_of, tax_id
      HAVING count(*) > 1) g
LEFT JOIN (SELECT as_of, tax_id, count(*) AS n FROM (
      SELECT DISTINCT as_of, tax_id, short_name FROM registry_rows WHERE tax_id IS NOT NULL AND short_name IS NOT NULL
      EXCEPT
      SELECT DISTINCT as_of, tax_id, short_name FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, raw_tax_id ORDER BY volume, line_no, file_name) AS rn
        FROM registry_rows WHERE tax_id IS NOT NULL) WHERE rn = 1 AND short_name IS NOT NULL)
    GROUP BY as_of, tax_id) lost USING (as_of, tax_id)""")

UNREGISTERED_FUND_CUSTODY_SQL = with_ctes(f"""
SELECT as_of, short_name, account, count(*) AS lines, count(DISTINCT instrument) AS instruments,
  CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS quantity
FROM (SELECT c.* FROM custody_rows c
      LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, short_name ORDER BY volume, line_no, file_name) AS rn2
                 FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, raw_tax_id ORDER BY volume, line_no, file_name) AS rn
                       FROM registry_rows) WHERE rn = 1) WHERE short_name IS NOT NULL) WHERE rn2 = 1) r
        ON r.as_of = c.as_of AND r.short_name = c.short_name
      WHERE c.prefix = {FUNDS} AND c.instrument_type IS DISTINCT FROM {CFF} AND r.tax_id IS NULL)
GROUP BY as_of, short_name, account""")

SHARED_TAX_IDS_SQL = f"""
WITH p AS (SELECT person_id, {ws('tax_id')} AS tax_id FROM persons WHERE {ws('tax_id')} IS NOT NULL AND {ws('tax_id')} <> '')
SELECT p.tax_id, count(DISTINCT p.person_id) AS persons, count(pf.client_id) AS clients,
  count(*) FILTER (WHERE pf.active = 1) AS active_clients, min(p.person_id) AS first_person_id
FROM p LEFT JOIN portfolios pf ON pf.client_id = p.person_id GROUP BY p.tax_id HAVING count(DISTINCT p.person_id) >= 2"""

UNKNOWN_CUSTODIAN_HOLDERS_SQL = with_ctes(f"""
SELECT as_of, tax_id, first(holder_name ORDER BY volume, line_no, file_name) FILTER (WHERE holder_name IS NOT NULL) AS holder_name,
  count(*) AS lines, count(DISTINCT instrument) AS instruments, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS quantity
FROM holder_rows WHERE prefix = {MGR} AND tax_id IS NOT NULL
  AND tax_id NOT IN (SELECT {ws('tax_id')} FROM persons WHERE tax_id IS NOT NULL)
GROUP BY as_of, tax_id""")

INSTRUMENT_CONCENTRATION_SQL = with_ctes("""
SELECT instrument, count(*) AS holders, CAST(sum(quantity) AS DECIMAL(34,8)) AS total,
  CAST(max(quantity) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS top_share,
  sum(CAST(quantity AS DOUBLE) * CAST(quantity AS DOUBLE)) / (CAST(sum(quantity) AS DOUBLE) * CAST(sum(quantity) AS DOUBLE)) AS hhi
FROM holder_q GROUP BY instrument HAVING sum(quantity) > 0""")

TOP_HOLDERS_BY_INSTRUMENT_SQL = with_ctes("""
SELECT instrument, holder_rank, tax_id, quantity, CASE WHEN total <> 0 THEN CAST(quantity AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (SELECT q.*, t.total, row_number() OVER (PARTITION BY q.instrument ORDER BY q.quantity DESC, q.tax_id) AS holder_rank
      FROM holder_q q JOIN (SELECT instrument, sum(quantity) AS total FROM holder_q GROUP BY instrument) t USING (instrument))
WHERE holder_rank <= 5""")

CLIENT_PORTFOLIO_VALUATION_SQL = with_ctes("""
SELECT client_id, count(*) AS positions, CAST(coalesce(sum(value), 0) AS DECIMAL(38,11)) AS notional,
  count(*) FILTER (WHERE nominal_price IS NULL) AS unpriced,
  first(security_id ORDER BY value DESC, security_id) FILTER (WHERE value IS NOT NULL) AS largest_security_id
FROM valued GROUP BY client_id""")

EXPOSURE_BY_TYPE_SQL = with_ctes(f"""
SELECT {ws('t.type_name')} AS type_name, count(*) AS positions, count(DISTINCT v.client_id) AS clients,
  CAST(coalesce(sum(v.value), 0) AS DECIMAL(38,11)) AS notional, count(*) FILTER (WHERE v.nominal_price IS NULL) AS unpriced
FROM valued v LEFT JOIN security_types t USING (type_id) GROUP BY 1""")

LEDGER_CUSTODY_COVERAGE_SQL = with_ctes("""
SELECT h.client_id, h.tax_id, count(*) AS pairs, count(*) FILTER (WHERE b.tax_id IS NULL) AS confirmed,
  count(*) FILTER (WHERE b.tax_id IS NULL) / count(*) AS coverage
FROM (SELECT DISTINCT client_id, tax_id, instrument FROM ledger_pos
      WHERE tax_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM fund_cli)) h
LEFT JOIN (SELECT DISTINCT tax_id, instrument FROM managed_final) b USING (tax_id, instrument)
GROUP BY h.client_id, h.tax_id""")

FUND_HOLDINGS_SUMMARY_SQL = with_ctes("""
SELECT c.tax_id, c.fund_name, c.custodian_instruments, c.custodian_qty, coalesce(l.n, 0) AS ledger_instruments,
  coalesce(b.n, 0) AS breaks
FROM (SELECT tax_id, first(fund_name ORDER BY volume, line_no, file_name) AS fund_name,
        count(DISTINCT instrument) AS custodian_instruments,
        CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS custodian_qty
      FROM fund_pos WHERE tax_id IS NOT NULL GROUP BY tax_id) c
LEFT JOIN (SELECT tax_id, count(DISTINCT instrument) AS n FROM ledger_pos GROUP BY tax_id) l USING (tax_id)
LEFT JOIN (SELECT tax_id, count(*) AS n FROM fund_breaks_final GROUP BY tax_id) b USING (tax_id)""")

TOP_BREAKS_BY_NOTIONAL_SQL = with_ctes("""
SELECT row_number() OVER (ORDER BY value DESC, instrument, tax_id) AS break_rank, tax_id, instrument, diff, price, value
FROM (SELECT p.*, pr.price, CAST(CAST(abs(p.diff) AS DECIMAL(20,8)) * pr.price AS DECIMAL(38,11)) AS value
      FROM (SELECT DISTINCT tax_id, instrument, diff FROM managed_final) p
      JOIN (SELECT instrument, first(nominal_price ORDER BY security_id) AS price FROM live GROUP BY instrument) pr USING (instrument)
      WHERE pr.price IS NOT NULL)
ORDER BY break_rank LIMIT 100""")

MISSING_AT_CUSTODIAN_RENDERED_SQL = with_ctes(f"""
SELECT coalesce(instrument, 'NA'), coalesce(asset_name, 'NA'),
  CASE WHEN in_managed THEN 'Sim' WHEN NOT in_managed THEN 'Não' ELSE 'NA' END,
  CASE WHEN in_fund THEN 'Sim' WHEN NOT in_fund THEN 'Não' ELSE 'NA' END,
  coalesce({plain('ledger_qty')}, 'NA'), coalesce(CAST(security_id AS VARCHAR), 'NA'),
  coalesce(strftime(issue_date, '%Y-%m-%d'), 'NA'), coalesce(strftime(maturity_date, '%Y-%m-%d'), 'NA'),
  coalesce({plain('nominal_price')}, 'NA'), coalesce({plain('notional')}, 'NA')
FROM mac""")

HOUSE_ACCOUNT_HISTORY_SQL = with_ctes(f"""
SELECT as_of, instrument, count(*) AS lines, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS quantity
FROM custody_rows WHERE prefix = {MGR} AND account = {HOUSE} AND instrument_type IS DISTINCT FROM {CFF}
GROUP BY as_of, instrument""")


def _changes(totals: str, date_col: str, keys: list[str]) -> str:
    """Day-over-day change per key between each date and the previous date present in ``totals``."""
    on = " AND ".join(f"c.{x} = p.{x}" for x in [date_col, *keys])
    sel = ", ".join(f"coalesce(c.{x}, p.{x}) AS {x}" for x in [date_col, *keys])
    extra = {
        "chg_totals": totals,
        "chg_days": f"SELECT {date_col}, lag({date_col}) OVER (ORDER BY {date_col}) AS prev "
                    f"FROM (SELECT DISTINCT {date_col} FROM chg_totals)",
        "chg_cur": f"SELECT t.* FROM chg_totals t JOIN chg_days d USING ({date_col}) WHERE d.prev IS NOT NULL",
        "chg_prev": f"SELECT d.{date_col}, {', '.join(f't.{x}' for x in keys)}, t.qty AS prev_qty "
                    f"FROM chg_days d JOIN chg_totals t ON t.{date_col} = d.prev",
    }
    return with_ctes(f"""
SELECT {sel}, CAST(coalesce(p.prev_qty, 0) AS DECIMAL(34,8)) AS prev_qty, CAST(coalesce(c.qty, 0) AS DECIMAL(34,8)) AS qty,
  CAST(coalesce(c.qty, 0) - coalesce(p.prev_qty, 0) AS DECIMAL(35,8)) AS change
FROM chg_cur c FULL JOIN chg_prev p ON {on}
WHERE coalesce(c.qty, 0) <> coalesce(p.prev_qty, 0)""", extra)


CUSTODY_POSITION_CHANGES_SQL = _changes(
    f"SELECT as_of, tax_id, instrument, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS qty FROM holder_rows "
    f"WHERE prefix = {MGR} AND tax_id IS NOT NULL AND instrument IS NOT NULL GROUP BY as_of, tax_id, instrument",
    "as_of", ["tax_id", "instrument"])

LEDGER_POSITION_CHANGES_SQL = _changes(
    f"SELECT position_date, client_id, security_id, CAST(sum(coalesce(quantity, 0)) AS DECIMAL(34,8)) AS qty "
    f"FROM position_history WHERE position_date BETWEEN {FIRST_SPAN} AND {LAST_SPAN} AND isodow(position_date) <= 5 "
    f"GROUP BY position_date, client_id, security_id", "position_date", ["client_id", "security_id"])

FEEDS = [f"custody_{R.manager_prefix}", f"custody_{R.funds_prefix}", f"registry_{R.funds_prefix}",
         f"holder_{R.manager_prefix}"]

FEED_INVENTORY_SQL = with_ctes(f"""
SELECT cal.as_of, fd.feed, coalesce(f.files, 0) AS files, coalesce(dl.n, 0) AS data_lines, coalesce(rj.n, 0) AS rejected
FROM (SELECT CAST(d AS DATE) AS as_of FROM generate_series(
        (SELECT min(as_of) FROM custody_files), (SELECT max(as_of) FROM custody_files), INTERVAL 1 DAY) g(d)
      WHERE isodow(d) <= 5) cal
CROSS JOIN (SELECT unnest({FEEDS}) AS feed) fd
LEFT JOIN (SELECT feed, as_of, count(DISTINCT file_name) AS files FROM (
      SELECT 'custody_' || prefix AS feed, as_of, file_name FROM custody_files WHERE prefix IN ({MGR}, {FUNDS})
      UNION ALL SELECT 'registry_' || prefix, as_of, file_name FROM registry_files WHERE prefix = {FUNDS}
      UNION ALL SELECT 'holder_' || prefix, as_of, file_name FROM holder_files WHERE prefix = {MGR})
    WHERE as_of IS NOT NULL GROUP BY feed, as_of) f USING (feed, as_of)
LEFT JOIN (SELECT feed, as_of, count(*) AS n FROM (
      SELECT 'custody_' || prefix AS feed, as_of FROM custody_checked WHERE prefix IN ({MGR}, {FUNDS})
      UNION ALL SELECT 'registry_' || prefix, as_of FROM registry_checked WHERE prefix = {FUNDS}
      UNION ALL SELECT 'holder_' || prefix, as_of FROM holder_checked WHERE prefix = {MGR}) GROUP BY feed, as_of) dl
  USING (feed, as_of)
LEFT JOIN (SELECT feed, as_of, count(*) AS n FROM (
      SELECT 'custody_' || prefix AS feed, as_of FROM custody_checked WHERE reason IS NOT NULL AND prefix IN ({MGR}, {FUNDS})
      UNION ALL SELECT 'registry_' || prefix, as_of FROM registry_checked WHERE reason IS NOT NULL AND prefix = {FUNDS}
      UNION ALL SELECT 'holder_' || prefix, as_of FROM holder_checked WHERE reason IS NOT NULL AND prefix = {MGR})
    GROUP BY feed, as_of) rj USING (feed, as_of)""")

HOLDER_TRAILER_CHECK_SQL = with_ctes(f"""
SELECT file_name, detail_lines, trailer_count, coalesce(trailer_count = detail_lines, false) AS matches
FROM (SELECT file_name, greatest(count(*) - 2, 0) AS detail_lines,
        CASE WHEN regexp_matches({ws("string_split(arg_max(line, line_no), ';')[2]")}, '^[0-9]+$')
             THEN CAST({ws("string_split(arg_max(line, line_no), ';')[2]")} AS BIGINT) END AS trailer_count
      FROM holder_files WHERE as_of IS NOT NULL GROUP BY file_name)""")

CUSTODIAN_TAX_IDS_SQL = with_ctes(f"""
SELECT raw_tax_id, tax_id, CASE WHEN regexp_matches(tax_id, '^[0-9]{{11}}$') THEN 'individual'
    WHEN regexp_matches(tax_id, '^[0-9]{{14}}$') THEN 'company' ELSE 'other' END AS kind, lines
FROM (SELECT raw_tax_id, {ws("translate(raw_tax_id, '.,-/', '')")} AS tax_id, count(*) AS lines
      FROM (SELECT f[5] AS raw_tax_id FROM holder_checked UNION ALL SELECT f[3] FROM registry_checked)
      WHERE raw_tax_id IS NOT NULL AND raw_tax_id <> '' GROUP BY raw_tax_id)""")

RELAY_PAYLOADS_SQL = "SELECT request_id, received_at, to_base64(encode(body)) AS message FROM relay_requests"
RELAY_DEDUP_SQL = "SELECT DISTINCT request_id, received_at, to_base64(encode(body)) AS message FROM relay_requests"
