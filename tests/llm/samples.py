"""Small invented documents for the tests, with odd rows among them."""

import random

SCHEMA = "text string, doc_id long, source string, cluster string"


def sentence(seed: int, size: int = 60) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 7))) for _ in range(size))


def odd_rows() -> list[tuple]:
    """A null, an empty, a blank and a one-word text, a very long one, and a null id."""
    long_text = "\n".join(sentence(1000 + i, 40) for i in range(500))
    texts = [None, "", " \n\t ", "word", long_text]
    return [(text, 900 + i, None, None) for i, text in enumerate(texts)] + [(sentence(77), None, "x", "y")]


def documents(spark, texts: list[str | None], odd: bool = True):
    """Documents numbered from 0, with columns whose names operators also use."""
    rows = [(text, i, "s", "c") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + (odd_rows() if odd else []), SCHEMA)
