"""Small made-up corpora for tests, with odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, hits int, shard string, key int"


def sentence(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta"]) for _ in range(3)) for _ in range(words)]


def documents(spark, texts):
    """Documents with ids from 0 and columns whose names operators use themselves."""
    rows = [(i, text, "en", f"s{i % 3}", "x", 1, "y", 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in any column, empty, repeated and very long texts, and repeated rows."""
    base = " ".join(sentence(1, 60))
    row = (3, base, None, "s0", None, None, None, None)
    return spark.createDataFrame(
        [
            row, row,
            (None, base + " end", None, None, None, None, None, None),
            (None, None, None, None, None, None, None, None),
            (4, "", "en", "s0", "x", 1, "y", 2),
            (5, None, "en", "s1", "x", 1, "y", 2),
            (6, " \t\n ", "en", "s1", "x", 1, "y", 2),
            (7, "kalomi " * 40_000, "en", None, "x", 1, "y", 2),
            (8, "é" * 3000 + " Kurz", "de", "s2", "x", 1, "y", 2),
        ],
        SCHEMA,
    )
