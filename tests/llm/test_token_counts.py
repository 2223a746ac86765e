"""Token counts against the tokenizers library on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from matchmart.llm import token_counts
from matchmart.llm.queries import TOKENIZER, document_token_counts
from matchmart.sources.tables import read_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _expected(path, text):
    return len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_library(spark, path, monkeypatch):
    # Made up: control strings, odd spaces, combining marks and texts of extreme length.
    texts = [
        None, "", " \n\t ", "one", "One one ONE", "don't we'll 123 a1b2", "a<|endoftext|>b <|startoftext|> <|end",
        "é ́e   x y   z", "\x1c a\x1cb \x00", "ΑΣ Σ ς", "🏆🏆 日本語のテキスト", "w" * 5000, "word, " * 400_000,
    ]
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts * 2)], "doc_id long, text string")
    rows = docs.select("doc_id", token_counts.count_tokens(docs, "text", spec).alias("n")).collect()
    assert {row.doc_id: row.n for row in rows} == {i: _expected(path, text) for i, text in enumerate(texts * 2)}
    empty = docs.limit(0)
    assert empty.select(token_counts.count_tokens(empty, "text", spec)).count() == 0


def test_forgotten_words_are_encoded_again(path, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    with open(path, encoding="utf-8") as file:
        lengths = token_counts.Lengths(file.read(), {b"the": 1})
    texts = ["the unbelievable cat", "sat on", "the unbelievable mat", "quietly and", "the unbelievable cat again"]
    assert [lengths.count(text.encode()) for text in texts] == [_expected(path, text) for text in texts]


def test_every_document_is_counted(spark, sf001, path):
    tokenizer = Tokenizer.from_file(path)
    expected = {
        (row.doc_id, len((row.text or "").encode()), n, n > 2048)
        for row in read_table(spark, sf001, "documents").collect()
        for n in [len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)]
    }
    assert {tuple(row) for row in document_token_counts(spark, sf001).collect()} == expected
