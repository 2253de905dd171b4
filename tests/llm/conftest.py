"""Small tables made up for the tests, with nulls, repeats, empty and long texts."""

import os
import random

import pytest

LONG = "x" * 30_000 + " " + "lorem ipsum dolor " * 3000


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """(doc_id, text) with common words in random order, passages that repeat, and odd rows."""
    draw = random.Random(1)
    words = "the quick brown fox jumps over lazy dogs while seven wizards brew potions beside an old mill".split()
    passage = " ".join(draw.choices(words, k=60))
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 90)))) for i in range(60)]
    rows += [(i, f"{i} start {passage} end {i}\nlast. {' '.join(draw.choices(words, k=9))}") for i in range(60, 75)]
    near = draw.choices([f"w{i}" for i in range(999)], k=300)
    rows += [(i, " ".join(near[:100 + i % 3] + [f"edit{i}"] + near[101 + i % 3:])) for i in range(75, 90)]
    return rows + [(90, None), (91, ""), (92, " \n\t "), (93, rows[3][1]), (94, rows[3][1]), (95, LONG),
                   (96, "Ünïcödé 日本語     emoji 🙂🙂  don't  we'll\r\n\r\n  x \x00 y"), (97, "two words"), (98, "two words")]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None, "mine", 1, 2.0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, n long, score double").repartition(3)
