"""Made-up rows that every operator on texts must cope with."""

import random

WORDS = "ba be bi bo bu da de di do du fa fe fi fo fu ga ge gi go gu".split()


def prose(words: int, seed: int) -> str:
    """Random made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(WORDS, k=3)) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "word", "é漢字 \U0001F600 end", prose(30_000, 1), "x" * 200_000,
             prose(40, 2), prose(40, 2), "same line\nsame line\n\nsame line", "a b  c \r\n d"]


def odd_documents(spark):
    """Odd texts under null and repeated keys, with columns whose names operators might use themselves."""
    rows = [(None if i == 2 else i // 2, t, "x", 1.5, i, "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, digest string, score double, row long, label string")
