"""Small corpora for the tests; all texts here are made up."""

import hashlib
import random
import re

SYLLABLES = ["ba", "ko", "ri", "tu", "né", "SA", "mo", "ß", "7"]

#: Odd texts that every operator must take: missing, empty, blank, one word, no words, ties, NUL, emoji, very long.
ODD = [None, "", " ", "\n", "\n\n \t\n", "word", "!!! ???", "a\x00b", "É é É", "😀 smile 😀", "x" * 5000, "the " * 3000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sentence(rng: random.Random, n: int) -> str:
    return "".join(
        "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) + rng.choice([" ", " ", " ", ", ", "\n", "-"])
        for _ in range(n)
    )


def corpus(seed: int, n: int, passages: list[str]) -> list[tuple[int, str | None]]:
    """``n`` invented texts with shared passages and copies, then the odd ones; ids rise with gaps."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(n):
        parts = [sentence(rng, rng.randint(0, 60))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            parts += [rng.choice(passages), sentence(rng, rng.randint(0, 20))]
        texts.append(rng.choice(texts) if texts and rng.random() < 0.15 else "".join(parts))
    return [(3 * i + 1, t) for i, t in enumerate(texts + ODD)]


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def frame(spark, rows, columns="doc_id bigint, text string"):
    return spark.createDataFrame(rows, columns)


def with_extra_columns(df):
    """Columns whose names clash with those that operators use inside."""
    from pyspark.sql import functions as F

    names = ["words", "pos", "term", "items", "n", "key", "cut", "line", "part", "score"]
    return df.withColumns({c: F.lit("x") for c in names})
