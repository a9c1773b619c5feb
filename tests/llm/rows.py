"""Small documents for the tests of the corpus operators, made up for them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, label string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["an", "the", "ou", "tion", "ér", "st", "ing"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def odd_documents(spark, more=()):
    """Texts with copies, near copies, NULLs and blanks, a long one, and columns whose names operators use too."""
    base = prose(1, 120)
    words = base.split(" ")
    texts = [base, base, " ".join([*words[:60], "other", *words[61:]]), None, "", " \n\t ", "one", prose(2, 30000), "x" * 5000,
             prose(3, 50) + "\n" + prose(4, 6), prose(4, 6) + "\n\n" + prose(5, 50), "ends <|endoftext|> Áb İ ΣΣ ² c", *more]
    rows = [(i, t, "en" if i % 3 else None, None, None if t is None else len(t), "k", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), texts
