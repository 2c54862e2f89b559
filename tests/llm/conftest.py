"""Small made-up document tables with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id long"


def words_of(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def plain_words_of(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def made_up_texts() -> list[str | None]:
    """Prose with exact and near copies, a shared passage, short, empty, null and very long texts."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = prose(60)
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "a b c d e", "aaaa " * 300, prose(9000)]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.randint(4, 120))
        texts += [" ".join(base), " ".join(base)]
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randint(1, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy).upper())
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(8)]
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """The texts under ids from 1, plus a row without an id and a repeated row."""
    rows = [(i, t, "en", "s", None, 7) for i, t in enumerate(made_up_texts(), 1)]
    rows += [(None, "no id here", None, None, None, None), rows[20]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
