"""Property tests: generated inputs, compared with plain-Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hoopframe.functions import parse_dmy
from hoopframe.operators.rows import latest_per_key

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

names = st.one_of(st.none(), st.text(alphabet="abAB éÉ;\"x", max_size=6))
seasons = st.one_of(st.none(), st.integers(2000, 2005))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), seasons, names), min_size=1, max_size=40))
def test_latest_per_key_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "player_id int, season int, player_name string")
    got = {r.player_id: (r.season, r.player_name)
           for r in latest_per_key(df, ["player_id"], "season", "player_name").collect()}

    def order(row):
        _, season, name = row
        # NULL season first, then newest; then smallest name, NULL last.
        return (season is not None, -(season or 0), name is None,
                (name or "").encode("utf-8"))
    expected = {}
    for row in sorted(rows, key=order):
        expected.setdefault(row[0], (row[1], row[2]))
    assert got == expected


def _python_dmy(text):
    if text is None:
        return None
    import re
    m = re.fullmatch(r"([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


dates = st.one_of(
    st.none(),
    st.builds(lambda d, m, y, s1, s2, pad: (f"{d:02d}" if pad else str(d)) + s1
              + (f"{m:02d}" if pad else str(m)) + s2 + str(y),
              st.integers(0, 32), st.integers(0, 13), st.integers(1990, 2030),
              st.sampled_from("-/."), st.sampled_from("-/"), st.booleans()),
    st.text(alphabet="0123456789-/", max_size=11))


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_parse_dmy_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_dmy("t").alias("d")).collect()]
    assert got == [_python_dmy(t) for t in texts]


fields = st.one_of(st.none(), st.text(alphabet='ab ;" \n', max_size=6))
