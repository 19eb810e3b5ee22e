"""Small tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

DOC_COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
               "size string, score string, _id string")


def text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeorst", k=rng.randint(2, 7))) for _ in range(words))


def documents(spark, count: int):
    """Plain documents; extra columns bear names that operators use themselves."""
    rng = random.Random(count)
    return spark.createDataFrame(
        [(1000 + i, text(rng, rng.randint(1, 120)), rng.choice(["en", "de"]),
          rng.choice(["s1", "s2", "s3", None]), 0, "x", "y", "z") for i in range(count)],
        DOC_COLUMNS)


def odd_documents(spark):
    """Copies, repeated rows and ids, NULLs, empty, blank and very long texts."""
    rng = random.Random(1)
    same, long = text(rng, 80), text(rng, 30_000)
    rows = [(1, same), (2, same), (3, text(rng, 80)), (4, None), (5, ""), (6, " \t\n "),
            (7, long), (7, text(rng, 9)), (8, "<|endoftext|> 's 中文 \U0001f600"),
            (9, same + " and one more"), (9, same + " and one more"), (None, text(rng, 70)),
            (10, "a " * 3000), (11, "line of text\n" * 40)]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", None if i == 2 else "s1",
                                   None, None, None, None) for i, t in rows], DOC_COLUMNS)
