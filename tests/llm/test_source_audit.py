"""The source audit against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from hoopframe.llm import queries, source_audit
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows, least_docs, ranks):
    lower = str.maketrans(source_audit.UPPER, source_audit.LOWER)
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall((text or "").translate(lower))
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    result = set()
    for lang, docs in seen.items():
        kept = [t for t, n in docs.items() if n >= least_docs]
        groups = {s: c for (lg, s), c in counts.items() if lg == lang}

        def shares(counter, kept=kept):
            size = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 1) // size for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        share = {s: shares(c) for s, c in groups.items()}
        for source, p in share.items():
            def gap(t, q, p=p):
                return (p[t] - q[t]) ** 2 // q[t]

            pairs = [(sum(gap(t, q) for t in kept), o) for o, q in share.items() if o != source]
            terms = [(gap(t, whole), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, ranks)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                result |= {(lang, source, part, item, value, i + 1)
                           for i, (value, item) in enumerate(found[:most])}
    return result


def test_equals_brute_force_on_made_up_texts(spark):
    r = random.Random(3)
    words = ["river", "River", "ÉTÉ", "été", "stone's", "漢字", "a1b", "x_y", "zebra", "Mill", "oak", "ﬁn"]
    rows = [(r.choice(["en", "fr", None]), r.choice(["a", "b", "", None, "é"]),
             " ".join(r.choices(words[:r.randint(1, 12)], k=r.randint(0, 30)))) for _ in range(90)]
    rows += [("en", "silent", None), ("en", "silent", "12 34"), ("xx", "s", "once"), ("xx", "t", None), rows[0]]
    docs = spark.createDataFrame([(*row, 1) for row in rows],
                                 "lang string, source string, text string, value int").repartition(4)
    for ranks in (4, 200):
        found = source_audit.audit_sources(docs, term_ranks=ranks).collect()
        assert len(found) == len(set(found))
        assert {tuple(row) for row in found} == brute_force(rows, 3, ranks)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_brute_force_on_stored_documents(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("lang", "source", "text")
    found = queries.source_divergences(spark, data_dir(scale)).collect()
    assert {tuple(row) for row in found} == brute_force(docs.collect(), 3, 200)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.audit_sources(docs).collect() == []
