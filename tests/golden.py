"""A small hand-worked day, written as input tables for the reconciliation.

All rows are made up for the test.  The rules use their own prefixes and
house account; the run date is 2023-03-23, so the snapshot date is 2023-03-22.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from posrecon import schemas
from posrecon.rules import Rules

RULES = Rules(manager_prefix="18020", funds_prefix="25049", house_account="18020003")
RUN_DATE = date(2023, 3, 23)
AS_OF = date(2023, 3, 22)
STAMP = "230322"

SECURITY_TYPES = [(1, "CDB"), (2, "DEB"), (3, "CDCA"), (4, "LFT")]
SECURITIES = [
    (1, "CDB01", 1, "Banco A - CDB - 110%", date(2022, 1, 10), date(2025, 1, 10), D("1000")),
    (2, "DEB01", 2, "Energia B - 1a", date(2021, 5, 3), date(2026, 5, 4), D("500")),
    (3, "DEB02", 2, "Rodovia C", date(2021, 6, 1), date(2027, 6, 1), D("100")),
    (4, "DEB02", 2, "Rodovia C - copia", date(2021, 6, 1), date(2027, 6, 1), D("101")),
    (5, "CDCA1", 3, "Agro D - 2a", date(2022, 2, 1), date(2024, 2, 1), D("10")),
    (6, "210100", 4, "Titulo publico", date(2020, 1, 2), date(2026, 3, 1), D("1")),
]
CLIENTS = [
    (10, "Ana Lima", 1, 1, "11111111111"),
    (11, "João Reis", 1, 1, "22222222222"),
    (12, "Carla Dias", 1, 1, "55555555555"),
    (20, "Fundo Alfa", 7, 1, "33333333000133"),
    (459, "Fundo Externo", 7, 1, "44444444000144"),
]
MATURITY = {s[0]: s[5] for s in SECURITIES}
POSITIONS = [
    (AS_OF, 10, 1, D("60")), (AS_OF, 10, 1, D("40")), (AS_OF, 10, 5, D("7")), (AS_OF, 10, 6, D("9")),
    (AS_OF, 12, 3, D("5")), (AS_OF, 20, 2, D("30")), (AS_OF, 20, 3, D("2")), (AS_OF, 459, 2, D("99")),
    (date(2023, 3, 21), 10, 4, D("999")),
]
# account, type, instrument, issue, maturity, quantity
MANAGED_CUSTODY = [
    ("90000001", "CDB", "CDB01", "20220110", "20250110", "100,5"),
    ("90000001", "CDCA", "CDCA1", "20220201", "20240201", "7,0"),
    ("90000001", "LF", "LF001", "20220301", "20280301", "3,0"),
    ("18020003", "DEB", "DEB01", "20210503", "20260504", "4,0"),
    ("18020003", "CFF", "CFF01", "20200102", "", "1,0"),
]
FUND_REGISTRY = [
    ("90000002", "Fundo Alfa FIM", "33.333.333/0001-33", "ALFA"),
    ("90000003", "Fundo Alfa FIM", "33.333.333/0001-33", "ALFA2"),
]
FUND_CUSTODY = [
    ("ALFA", "90000002", "DEB", "DEB01", "20210503", "20260504", "25,0"),
    ("ALFA", "90000002", "CFF", "CFF02", "20200102", "", "8,0"),
    ("ALFA2", "90000003", "DEB", "DEB01", "20210503", "20260504", "1,0"),
]
HOLDER_CUSTODY = [
    ("111.111.111-11", "Ana Lima", "CDB ", "CDB01 ", "100,5"),
    ("111.111.111-11", "Ana Lima", "CDCA", "CDCA1", "7,0"),
    ("222.222.222-22", "João Reis", "LF", "LF001", "3,0"),
    ("222.222.222-22", "João Reis", "CFF ", "CFF01", "2,0"),
]


def custody_line(short, account, typ, inst, issue, mat, qty):
    f = [short, account, "CLIENTE", typ, inst, "x", "", "0", issue, mat, "", "0", "0", qty]
    return ";".join(f)


def holder_line(tax, name, typ, inst, qty):
    f = ["DEP", "123", "CONTA", "F", tax, name, "BALC", typ, inst, "ISIN", "LIVRE", qty,
         "ATIVA", "18020", "18020001", "", "", "1", "NORMAL", "N", ""]
    return ";".join(f)


def feed_lines():
    custody = [(f"18020_{STAMP}_DPOSICAOCUSTODIA_1.CETIP", i + 1, custody_line("GESTORA", *r))
               for i, r in enumerate(MANAGED_CUSTODY)]
    custody += [(f"25049_{STAMP}_DPOSICAOCUSTODIA_1.CETIP", i + 1, custody_line(*r)) for i, r in enumerate(FUND_CUSTODY)]
    reg_name = f"25049_{STAMP}_DDADOS_1.CETIP21-SAP"
    registry = [(reg_name, 1, "CONTA;NOME;CNPJ;NOME_SIMPLIFICADO;ADMINISTRADOR;SITUACAO")]
    registry += [(reg_name, i + 2, ";".join([*r, "25049", "ATIVO"])) for i, r in enumerate(FUND_REGISTRY)]
    hold_name = f"18020_{STAMP}_DPOSCUSTANALITICO_1.SIC"
    holder = [(hold_name, 1, "0;DPOSCUSTANALITICO;20230322;18020;V1")]
    holder += [(hold_name, i + 2, holder_line(*r)) for i, r in enumerate(HOLDER_CUSTODY)]
    holder.append((hold_name, len(holder) + 1, f"9;{len(HOLDER_CUSTODY):09d};FIM"))
    return custody, registry, holder


def write_tables(spark, root: str) -> str:
    custody, registry, holder = feed_lines()
    data = {
        "security_types": SECURITY_TYPES,
        "securities": SECURITIES,
        "portfolios": [(c[0], c[1], c[2], c[3]) for c in CLIENTS],
        "persons": [(c[0], c[1], c[4]) for c in CLIENTS],
        "position_history": [(d, c, s, q, MATURITY[s]) for d, c, s, q in POSITIONS],
        "custody_lines": custody,
        "registry_lines": registry,
        "holder_lines": holder,
        "relay_requests": [],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.ALL_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
