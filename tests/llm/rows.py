"""Small document tables for the corpus operators, with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

WORDS = ["river", "stone", "Light", "of", "the", "quiet", "mountain,", "é", "naïve", "storm", "a", "lantern."]


def prose(seed: int, n: int) -> str:
    """``n`` words in lines of varying length."""
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + str(rng.randrange(30)) * rng.randrange(2)
                   + rng.choice([" ", " ", " ", "  ", "\n"]) for _ in range(n))


ODD_TEXTS = [None, "", " ", "\n\n", "x", "\t a \x0b b\r\n", "!!! 123 ---", "日本語 テキスト", "a\x00b c",
             "word " * 5000, "Ünïcode space line", "z" * 20000]


def documents(spark, texts, first_id: int = 0, extra: dict | None = None):
    """A table of documents numbered from ``first_id``, optionally with more constant columns."""
    from pyspark.sql import functions as F
    rows = [(first_id + i, t, ["en", None, "fr"][i % 3], f"s{i % 4}" if i % 5 else None,
             None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({k: F.lit(v) for k, v in (extra or {}).items()})


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
