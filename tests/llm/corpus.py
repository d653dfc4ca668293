"""Made-up documents that the tests of corpus operators share."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


def frame(spark, texts, ids=None):
    rows = [(i, t, "en", "s", len(t) if t is not None else None) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)
