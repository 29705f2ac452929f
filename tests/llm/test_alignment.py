"""Alignment of two tokenizers against both libraries on whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hoopframe.llm import alignment, queries
from tests.conftest import data_dir

# Texts made up for these tests: white space runs, characters that pieces cannot give back,
# special tokens' strings, scripts without spaces, long runs.
TEXTS = [None, "", " ", "\n", "one", " two  words ", "a\n\nb \t c", "▁ is replaced", "<|endoftext|> <s> <0x0A>",
         "naïve café 🙂👩‍👩‍👧 \x00 \x1c x", "it's 1999, don't", "中文，没有空格。日本語テキスト" * 40, "q" * 900, "ab " * 400,
         "x" * 300 + "\n" * 200 + "1234567" * 60, "Ünder  den   Linden\r\n" * 30, " " * 500 + "end"]


@pytest.fixture(scope="module")
def files():
    return queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def libraries(files):
    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=files[1])


def brute_force(texts, libraries):
    """Rows in order: n_a, n_b, n_groups, n_links, digest, n_best, count_sum."""
    byte_level, pieces = libraries
    letters = alignment.byte_letters()
    parsed = []
    for text in texts:
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        b_names = [pieces.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
                   for i, n in zip(b, b_names, strict=True)]
        if b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            a, b = [], []
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            left, right, a_end, b_end = [a[i]], [b[j]], len(a_bytes[i]), len(b_bytes[j])
            links.append((a[i], b[j]))
            i, j = i + 1, j + 1
            while a_end != b_end:
                if a_end < b_end:
                    left.append(a[i])
                    a_end, i = a_end + len(a_bytes[i]), i + 1
                else:
                    right.append(b[j])
                    b_end, j = b_end + len(b_bytes[j]), j + 1
                links.append((a[i - 1], b[j - 1]))
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        parsed.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in parsed for link in links)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [(a, b, len(groups), len(links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links))
            for a, b, groups, links in parsed]


@pytest.mark.parametrize(("part_chars", "frequent"), [(50, 1 << 21), (7, 40), (32_768, 300)])
def test_equals_brute_force(spark, files, libraries, monkeypatch, part_chars, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "PARTS_PER_JOIN", 3)
    texts = TEXTS + TEXTS[4:9]
    docs = spark.createDataFrame([(i, text, "kept", 1) for i, text in enumerate(texts)],
                                 "doc_id bigint, text string, given string, n_a int").repartition(3)
    found = {row.doc_id: row for row in
             alignment.align_tokenizers(docs, *files, part_chars=part_chars).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(brute_force(texts, libraries)):
        assert found[i].given == "kept"
        assert tuple(found[i])[2:] == expected, texts[i]


def test_joining_fragments_is_associative(files):
    aligner = alignment.Aligner(*[open(file, "rb").read() for file in files])
    r = random.Random(4)
    for text in [" " + t for t in TEXTS if t and "▁" not in t]:
        whole = aligner.read(text, 0, text, 0)
        parts = [aligner.read(*part) for part in aligner.parts(text, 5)]
        while len(parts) > 1:
            i = r.randrange(len(parts) - 1)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert parts[0].groups.written == whole.groups.written
        assert np.array_equal(np.sort(parts[0].groups.pairs), np.sort(whole.groups.pairs))


def test_stored_documents(spark, libraries):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    found = queries.tokenizers_aligned(spark, data_dir("odd")).collect()
    expected = zip([d.doc_id for d in docs], brute_force([d.text for d in docs], libraries), strict=True)
    assert sorted(map(tuple, found), key=str) == sorted(((i, *rest) for i, rest in expected), key=str)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align_tokenizers(docs, *files).collect() == []
