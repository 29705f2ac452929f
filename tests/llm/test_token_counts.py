"""Token counts against the library on whole texts."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from hoopframe.llm import queries, token_counts

# Texts made up for these tests: special tokens' strings, separators that are not white
# space, letters that change under normalisation, long runs.
TEXTS = [None, "", " \n\t ", "one", "Don't STOP, it's 1999!!", "a<|endoftext|>b <|startoftext|> c",
         "x\x1cy\x1d \x1e z\x85w", "été Å ̈ x", "İstanbul ΣΑΣ ß ﬁ", "中文，没有空格。" * 300,
         "word " * 4000, "q" * 5000, "two words　here now", "🙂🙂 👩‍👩‍👧", "word word"]


@pytest.fixture(scope="module")
def file():
    return queries.tokenizer_file("word_bpe_49k.json")


def test_counts_equal_the_library(spark, file):
    rows = [(i, text, "kept", 7) for i, text in enumerate(TEXTS + TEXTS[3:6])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string, n_tokens int").repartition(3)
    library = Tokenizer.from_file(file)
    found = token_counts.count_tokens(docs, file, limit=100).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit, row.word) == (expected, expected > 100, "kept"), row.text
        assert row.n_bytes == len((row.text or "").encode())


def test_counts_do_not_depend_on_what_is_remembered(monkeypatch, file):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 2)
    library = Tokenizer.from_file(file)
    lengths = token_counts.WordLengths(library, "stone river", bytes([1, 1]))
    for text in ["stone a b c river a b c", "", "unheard-of words, twice unheard-of"]:
        assert lengths.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_empty_table(spark, file):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert token_counts.count_tokens(docs, file).collect() == []


def test_frequent_words_are_counted_over_all_rows(spark):
    docs = spark.createDataFrame([("a b a",), ("b a c",), (None,)], "text string").repartition(2)
    assert token_counts.frequent_words(docs, most=2) == ["a", "b"]
