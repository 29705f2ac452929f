"""Operators on tables whose columns bear the names of temporary ones."""

from __future__ import annotations

import pytest

from hoopframe.llm import html_text, pii, quality_rules, substring_dedup

# Made-up text with an invented person.
TEXT = "The report that Mr. Alder wrote for the board was read by all of them and then filed away."
NAMES = ["_words", "_Lines", "_windows", "_pieces", "_doc", "_cut", "_host", "_part", "_path",
         "_names", "_found", "_key", "_written", "aside_words"]


@pytest.mark.parametrize("operator, result", [
    (quality_rules.apply_rules, "n_words"), (substring_dedup.remove_repeats, "kept_text"),
    (html_text.extract_text, "text"), (lambda docs: pii.replace_entities(docs, key="test"), "text")])
def test_temporary_names_leave_columns_alone(spark, operator, result):
    url = "http://example.org/a"
    rows = [(i, TEXT, f"<html><body><p>{TEXT}</p></body></html>", url) for i in (1, 2)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, html string, url string")
    named = spark.createDataFrame([(*r, *[f"{n} {r[0]}" for n in NAMES]) for r in rows],
                                  ", ".join(["doc_id long, text string, html string, url string",
                                             *[f"{n} string" for n in NAMES]]))
    got = operator(named)
    assert set(NAMES) <= set(got.columns)
    found = sorted(got.select("doc_id", result, *NAMES).collect())
    assert [tuple(r[2:]) for r in found] == [tuple(f"{n} {i}" for n in NAMES) for i in (1, 2)]
    assert [tuple(r[:2]) for r in found] == sorted(map(tuple, operator(plain).select("doc_id", result).collect()))
