"""Small made-up corpora for the tests of the text operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Rows that every operator must stand: nulls, empty and blank texts, repeated rows and ids, odd characters. Made up for the tests.
ODD = [
    (None, "a text whose row has no id at all"),
    (None, None),
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "\x00 nul \x85 and   spaces   ß ﬁ 漢字 🙂 é"),
    (904, "twice the same row"),
    (904, "twice the same row"),
    (904, "the same id with another text"),
    (905, "x" * 5000),
]


def corpus(seed: int = 1, size: int = 60) -> list[tuple[int | None, str | None]]:
    """Texts of invented words with shared passages, near copies and exact copies, and the odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(300)]
    prose = lambda n: [pick.choice(words) for _ in range(n)]
    passages = [prose(n) for n in (12, 19, 20, 21, 45, 90)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(size):
        text = prose(pick.randint(0, 60)) + pick.choice(passages) + prose(pick.randint(0, 40))
        if rows and i % 4 == 0:  # a copy with an edit or none
            text = (pick.choice(rows)[1] or "").split(" ")
            text[pick.randrange(len(text))] = pick.choice(words) if i % 8 else text[-1]
        rows.append((i, pick.choice([" ", " ", "  ", "\n"]).join(text)))
    return [*rows, *ODD]


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows as documents, with further columns whose names operators also use."""
    return spark.createDataFrame([(i, x, f"site{n % 5}", n, "k") for n, (i, x) in enumerate(rows)], "doc_id long, text string, source string, kept long, chunk string")


def in_order(rows: list[tuple[int | None, str | None]]) -> list[tuple[int | None, str | None]]:
    """By id, then text; rows without id last, and null texts behind others."""
    return sorted(rows, key=lambda x: (x[0] is None, x[0] or 0, x[1] is None, x[1] or ""))
