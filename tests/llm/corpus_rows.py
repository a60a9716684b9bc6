"""Small invented documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

SYLLABLES = ["an", "er", "tion", "the", "on", "ó", "ß", "le", "qu", "x1"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, white space only, one word, no letters, control characters, one very long word."""
    return [None, "", " \t\n\r\x0b\x0c ", "word", "12 !! 34", "a\x00b c\x7fd", "y" * 5000, "▁ mark ▁▁", "  two  spaces "]


def corpus(rng: random.Random, n: int = 60) -> list[tuple[int, str | None]]:
    """Documents with exact copies, near copies, shared passages and the odd texts."""
    texts: list[str | None] = [" ".join(words(rng, rng.choice([3, 12, 40, 150]))) for _ in range(n)]
    texts += [texts[0].upper(), texts[1].replace(" ", " \n"), texts[2], texts[2], texts[3] + " "]
    for source in texts[:n // 3]:
        changed = source.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    passage = " ".join(words(rng, 90))
    texts += [f"{' '.join(words(rng, k))} {passage} {' '.join(words(rng, 9))}" for k in (0, 5, 30)]
    texts.append(" ".join(["again"] * 200))
    texts += odd_texts()
    ids = rng.sample(range(-50, 10 * n), len(texts))
    return list(zip(ids, texts))


def table(spark, rows, schema="doc_id long, text string"):
    """A table of the rows with extra columns whose names the operators use inside."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.withColumns({"id": F.lit("other"), "digest": F.lit(1), "n_words": F.lit(None).cast("int"), "part": F.lit(2.5)})
