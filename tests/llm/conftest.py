"""Small tables of documents, made up for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "the an ing er on tion ed re st ly wh sh".split(),
    "es": "que os la do ción ar mente ie ra ga ll ñ".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented words of a language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    """``text`` with some words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def corpus() -> list[tuple]:
    """Documents in two languages with exact and near copies, then odd rows."""
    rows = [(i, prose(i, 30 + 7 * i, "es" if i % 3 == 0 else "en")) for i in range(40)]
    rows += [(100 + i, rows[i][1]) for i in range(0, 40, 4)]
    rows += [(200 + i, edited(rows[i][1], i, 1 + i % 5)) for i in range(10, 40)]
    rows += [(300 + i, edited(rows[30][1], 50 + i, i)) for i in range(25)]
    rows += [(400, None), (401, ""), (402, " \n\t"), (403, "one"), (404, "One"), (405, "a b\x0bc"), (406, "ab c"), (407, "12 34 !"),
             (408, prose(5, 30000)), (409, "é́ 中文 𝒳"), (410, "x" * 30000), (1, rows[1][1]), (1, "another text"), (None, prose(77, 40)), (None, None)]
    return [(doc, text, "es" if doc is not None and doc % 3 == 0 else "en" if doc else None, None, None) for doc, text in rows]


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """The corpus as a written table, which gives its rows in the same order each time."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
