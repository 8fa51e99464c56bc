"""Tokenizer files and small corpora for the corpus operators."""

from __future__ import annotations

import pytest

from starmart.llm.jobs import tokenizer_file

# Made up for the tests: odd texts that an encoder or a splitter could trip over.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "  two  spaces ", "x\n b\n", "▁a ▁ b", "a▁b", "日本 語　x", "\x00a \x00", "<s> </s> <unk>",
    "a<|endoftext|> b <|endoftext|>", "don't it's 'S", "a\tb \t c", "\x1c a\x1c b", "a\x85 b", "12,3 4.5%", "é́ ﬁ ½", "🙂 🙂🏽x",
    "\r\n a\r\nb", "THE!! a#### x", "word " * 5000, "a" * 3000,
]


@pytest.fixture(scope="session")
def pieces_model() -> bytes:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def byte_tokenizer() -> bytes:
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with columns whose names clash with those of results."""
    rows = [(i, text, "n", 1.5) for i, text in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
