"""Small invented documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def prose(n_words: int, seed: int, vocabulary: int = 400) -> str:
    """Invented words in random order."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}{'aeiou'[rng.randrange(5)]}" for _ in range(n_words))


def documents(spark, texts, first: int = 0):
    return spark.createDataFrame([(first + i, t, "en", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "one", "Two words", "é É ß 你好 \u00a0x", "a\u0000b", "x" * 5000, "tie tie tie tie", "tie tie tie tie"]
