"""Keyed masks for tax ids and names, as column expressions.

A mask depends on the text and the key only, so equal ids stay equal in every
table, spelling and run with one key.  Spark shows the key in query plans:
keep plans and event logs of a masking job as safe as the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
# Two halves of up to 18 digits each fit 64-bit integers.
LONGEST_PERMUTED = 36


def keyed_number(key: str, *parts: Column) -> Column:
    """A pseudo-random integer below 2**60 for the given values under ``key``."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def mask_digits(digits: Column, key: str) -> Column:
    """A keyed one-to-one mapping of the digit strings of each length onto themselves.

    Feistel rounds: each adds to one half of the digits a keyed number made
    from the other half, which only the key can subtract again.  Strings over
    36 digits, longer than any tax id, get keyed digits instead, which coincide
    for two of them with a chance of about one in 10**36.
    """
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    number = lambda text: F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))
    ten_to = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("bigint")
    halves = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    start = halves(number(F.substring(digits, F.lit(1), left)), number(F.substring(digits, left + 1, size)))

    def mix(state: Column, turn: Column) -> Column:
        modulus = F.when(turn % 2 == 0, ten_to(left)).otherwise(ten_to(size - left))
        return halves(state["b"], (state["a"] + keyed_number(key, size, turn, state["b"])) % modulus)

    padded = lambda n, width: F.lpad(n.cast("string"), width, F.lit("0"))
    join = lambda s: F.concat(padded(s["a"], left), padded(s["b"], size - left))
    permuted = F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, mix, join)
    keyed = F.concat(*[padded(keyed_number(key, digits, F.lit(i)) % 10**12, F.lit(12)) for i in range(3)])
    return F.when(size <= LONGEST_PERMUTED, permuted).otherwise(F.rpad(keyed, size, keyed))


def mask_tax_id(tax_id: Column, key: str) -> Column:
    """``tax_id`` with other digits in the places of its digits 0-9; punctuation, spaces and letters stay."""
    masked = F.split(mask_digits(F.regexp_replace(tax_id, "[^0-9]", ""), key), "")
    between = F.split(tax_id, "[0-9]", -1)
    return F.array_join(F.zip_with(between, masked, lambda text, digit: F.concat(text, F.coalesce(digit, F.lit("")))), "")


def mask_name(name: Column, key: str) -> Column:
    """An invented name for each name; null, empty and blank ones stay.  Upper and lower case give the same name."""
    known = F.upper(F.trim(name))
    code = F.upper(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), known), 256), 1, 16))
    return F.when(known != "", F.concat(F.lit("NAME "), code)).otherwise(name)
