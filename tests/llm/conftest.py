"""Small made-up document tables with the oddities that real corpora have."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, kept string, shard string, part string, block string"


def table(spark, texts, sources=None, ids=None):
    """Documents with the given texts, and with columns named like those that operators make."""
    ids = ids or list(range(len(texts)))
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), 7, "x", "y", "z", "w") for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [
    None, "", " ", "\n\t ", "word", "one two three", "a  b", "a b", "a\n\nb", " a b ", "naïve café — 東京 ١٢٣", "x" * 5000,
    "tab\tand\x0bvertical\x0cfeed\r\n", "nbsp  here  em \x1c sep\x85 next", "<|endoftext|> inside<|endoftext|>",
    "it's we'll  don't\n\n\nend   ", "a b c d e f g h " * 40, "long text " * 30000, "one two three", "one two three",
    "emoji 👩‍👩‍👧 \U0001F600\U0001F600!!", "1234567890 3.14159", "   leading", "trailing   ", "ÉTÉ Été été",
]


@pytest.fixture(scope="session")
def odd(spark):
    return table(spark, ODD_TEXTS)


@pytest.fixture(scope="session")
def empty(spark):
    return table(spark, ["x"]).where("false")


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))


@pytest.fixture(scope="session")
def labels(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
