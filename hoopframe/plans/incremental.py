"""Incremental maintenance of the curated tables: corrections, player
batches and player lines appended in arrival order.

All three publish through the table set's commits, so a rerun or a restart
never shows half an update.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions import cut_text
from hoopframe.operators.integrity import (
    IntegrityError,
    length_violations,
    over_limit,
    require,
)
from hoopframe.operators.rows import keep_matching, latest_per_key, split_by_possible_match
from hoopframe.plans.curated import PLAY_COLUMNS, play_row_columns
from hoopframe.plans.reports import free_throw_accuracy_all_seasons
from hoopframe.schemas import PLAYER_SPEC, PLAYS_SPEC
from hoopframe.sources.tableset import TableSet

LINE_KEY = ["game_id", "team_id", "player_id"]
STATS = ["free_throws_successful", "free_throws_attempted", "player_points"]


def null_safe_on(left: DataFrame, right: DataFrame, columns) -> Column:
    """Join condition equal on every column, NULL equal to NULL."""
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[c]) for c in columns])


# -- corrections ---------------------------------------------------------

def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per line key, the correction with the latest received_at, ties to the
    larger correction_id.  A max over a struct aggregates partially, so a
    line corrected many times costs no more shuffle than one corrected once."""
    best = F.max(F.struct("received_at", "correction_id", *STATS)).alias("_c")
    return corrections.groupBy(*LINE_KEY).agg(best).select(
        *LINE_KEY, *[F.col(f"_c.{c}").alias(c)
                     for c in ("received_at", "correction_id", *STATS)])


def apply_corrections(plays: DataFrame, corrections: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """(corrected lines, corrections matching no line).

    The winning correction's three statistics replace the line's, NULLs
    included; lines without corrections keep their values, and most of them are
    not shuffled.
    """
    touched, untouched = split_by_possible_match(plays.select(*PLAY_COLUMNS), corrections, LINE_KEY)
    latest = latest_corrections(corrections)
    fixes = latest.select(*LINE_KEY, *[F.col(c).alias(f"_new_{c}") for c in STATS],
                          F.lit(True).alias("_fixed"))
    joined = touched.join(fixes, LINE_KEY, "left")
    corrected = joined.select(*[
        F.when(F.col("_fixed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in STATS else F.col(c) for c in PLAY_COLUMNS])
    unmatched = corrections.join(touched.select(*LINE_KEY), LINE_KEY, "left_anti")
    return untouched.unionByName(corrected), unmatched


def upsert_corrections(store: TableSet, corrections: DataFrame) -> DataFrame:
    """Publish the corrected lines as ``plays`` and the corrections that match no
    line as ``corrections_rejected``; return the published lines.

    Applying the same feed again gives the same table.
    """
    corrected, unmatched = apply_corrections(store.read("plays"), corrections)
    path = store.stage("plays", corrected)
    rejected = store.stage("corrections_rejected", unmatched)
    store.commit({"plays": [path], "corrections_rejected": [rejected]}, note="corrections")
    return store.read("plays")


def refresh_free_throw_report(store: TableSet, corrections: DataFrame) -> DataFrame:
    """Apply corrections to ``plays`` and bring the published ``free_throw_report``
    up to date with them, in one commit; return the figures that changed.

    The report is published from the present lines first if there is none yet.
    ``change`` says whether a season and name was added, removed or changed.
    """
    def report(plays: DataFrame) -> str:
        return store.stage("free_throw_report", free_throw_accuracy_all_seasons(
            store.read("player"), plays, store.read("game")))

    if "free_throw_report" not in store.manifest():
        store.commit({"free_throw_report": [report(store.read("plays"))]}, note="first report")
    old = store.read("free_throw_report")
    corrected, unmatched = apply_corrections(store.read("plays"), corrections)
    lines = store.stage("plays", corrected)
    store.commit({"plays": [lines],
                  "corrections_rejected": [store.stage("corrections_rejected", unmatched)],
                  "free_throw_report": [report(store.read_paths("plays", [lines]))]},
                 note="corrections and report")

    def figures(rows: DataFrame, version: str) -> DataFrame:
        return rows.select("season", "player_name", F.struct("attempted", "made").alias(version))

    # Each report has one row per season and name, so max only picks it.
    both = (figures(old, "old").unionByName(figures(store.read("free_throw_report"), "new"),
                                            allowMissingColumns=True)
            .groupBy("season", "player_name").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "season", "player_name", change.alias("change"),
        *[F.col(f"{v}.{c}").alias(f"{v}_{c}") for v in ("old", "new") for c in ("attempted", "made")])


# -- player batches ------------------------------------------------------

def merge_player_batch(store: TableSet, batch: DataFrame) -> DataFrame:
    """Merge raw player rows into the player table by the load rule.

    The rule picks one row per id by a total order, so merging batches in
    any split and any order ends with the table a single load would give.
    """
    require({"player text length": length_violations(
        batch, PLAYER_SPEC.text_columns)})
    rows = batch.select(cut_text("player_name").alias("player_name"),
                        "player_id", "season")
    if "player" in store.manifest():
        rows = store.read("player").unionByName(rows)
    merged = latest_per_key(rows, ["player_id"], newest="season",
                            tie_break="player_name")
    require({"player primary key": merged.where(F.col("player_id").isNull())})
    store.commit({"player": [store.stage("player", merged)]}, note="player batch")
    return store.read("player")


# -- player lines in arrival order ----------------------------------------

ARRIVALS = "player lines by arrival day"


def _last_arrival_day(store: TableSet) -> dt.date | None:
    day = store.progress(ARRIVALS)
    return dt.date.fromisoformat(day) if day else None


def append_lines_by_arrival(store: TableSet, plays_raw: DataFrame,
                            player_raw: DataFrame, game_ids: DataFrame,
                            team_ids: DataFrame,
                            through: dt.date | None = None) -> DataFrame:
    """Append raw player lines to ``plays`` in daily arrival batches.

    Days after the last committed one, up to ``through``, are processed in
    time order.  A day's batch drops lines of unknown players and lines
    equal to ones already loaded; each remaining distinct line belongs to
    the day it first arrived.  A day whose lines break the line key (against
    loaded lines or each other), name an unknown game or team, or hold a text
    over its limit fails, and no later day is applied; the days before it are published.

    All days are computed in one distributed pass and the accepted days are
    published together in one commit that records the last of them, instead
    of one job and one commit per day.
    """
    day = F.to_date("received_at")
    after = _last_arrival_day(store)
    lines = plays_raw.withColumn("batch_day", day)
    if after is not None:
        lines = lines.where(F.col("batch_day") > F.lit(after))
    if through is not None:
        lines = lines.where(F.col("batch_day") <= F.lit(through))
    known = keep_matching(lines.select(*play_row_columns(), "batch_day"), player_raw,
                          "player_id")
    firsts = known.groupBy(*PLAY_COLUMNS).agg(F.min("batch_day").alias("batch_day"))
    loaded = store.read("plays") if "plays" in store.manifest() else None
    if loaded is not None:
        firsts = firsts.join(loaded, null_safe_on(firsts, loaded, PLAY_COLUMNS),
                             "left_anti")
    # Reused by the checks and the write: cut the lineage once, into the
    # shared checkpoint folder.
    firsts = firsts.checkpoint()

    # Day on which each key first has a second version; loaded lines count
    # as day NULL, sorted first.
    versions = firsts.select(*LINE_KEY, "batch_day")
    if loaded is not None:
        touched = loaded.select(*LINE_KEY).join(versions.select(*LINE_KEY).distinct(),
                                                LINE_KEY, "left_semi")
        versions = versions.unionByName(
            touched.withColumn("batch_day", F.lit(None).cast("date")))
    nth = F.row_number().over(Window.partitionBy(*LINE_KEY)
                              .orderBy(F.asc_nulls_first("batch_day")))
    key_fail = versions.withColumn("_n", nth).where(F.col("_n") == 2) \
                       .agg(F.min("batch_day")).first()[0]
    ref_fail = (firsts.join(game_ids.select("game_id").distinct(), "game_id", "left_anti")
                .unionByName(firsts.join(team_ids.select("team_id").distinct(),
                                         "team_id", "left_anti"))
                .agg(F.min("batch_day")).first()[0])
    text_fail = (lines.where(reduce(lambda a, b: a | b, map(over_limit, PLAYS_SPEC.text_columns)))
                 .agg(F.min("batch_day")).first()[0])
    failures = [d for d in (key_fail, ref_fail, text_fail) if d is not None]
    fail_day = min(failures) if failures else None

    accepted = firsts if fail_day is None else firsts.where(
        F.col("batch_day") < F.lit(fail_day))
    last_day = accepted.agg(F.max("batch_day")).first()[0]
    if last_day is not None:
        path = store.stage("plays", accepted)
        paths = (store.manifest().get("plays", ([], 0))[0]) + [path]
        store.commit({"plays": paths}, note="lines by arrival",
                     progress={ARRIVALS: last_day.isoformat()})
    if fail_day is not None:
        raise IntegrityError({"plays batch": [("first failing arrival day",
                                               fail_day.isoformat())]})
    return store.read("plays")


# Reference SQL (DuckDB dialect), after the curated-table CTEs.
APPLY_PLAYS_CORRECTIONS_SQL = """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id
                                 ORDER BY received_at DESC, correction_id DESC) AS rn
    FROM plays_corrections) AS r WHERE rn = 1
)
SELECT p.game_id, p.team_id, p.game_city, p.player_id,
       CASE WHEN l.game_id IS NULL THEN p.free_throws_successful ELSE l.free_throws_successful END AS free_throws_successful,
       CASE WHEN l.game_id IS NULL THEN p.free_throws_attempted ELSE l.free_throws_attempted END AS free_throws_attempted,
       CASE WHEN l.game_id IS NULL THEN p.player_points ELSE l.player_points END AS player_points
FROM plays p LEFT JOIN latest l
  ON l.game_id = p.game_id AND l.team_id = p.team_id AND l.player_id = p.player_id
"""

REFRESH_REPORTS_SQL = APPLY_PLAYS_CORRECTIONS_SQL.replace(
    "SELECT p.game_id", ", corrected AS (SELECT p.game_id", 1) + """
), old AS (
  SELECT g.season, n.player_name, SUM(free_throws_attempted) AS attempted, SUM(free_throws_successful) AS made
  FROM plays JOIN game g USING (game_id) LEFT JOIN player n USING (player_id)
  WHERE g.season IS NOT NULL GROUP BY ALL HAVING SUM(free_throws_attempted) > 0
), new AS (
  SELECT g.season, n.player_name, SUM(free_throws_attempted) AS attempted, SUM(free_throws_successful) AS made
  FROM corrected JOIN game g USING (game_id) LEFT JOIN player n USING (player_id)
  WHERE g.season IS NOT NULL GROUP BY ALL HAVING SUM(free_throws_attempted) > 0
)
SELECT coalesce(o.season, n.season), coalesce(o.player_name, n.player_name),
       CASE WHEN o.season IS NULL THEN 'added' WHEN n.season IS NULL THEN 'removed' ELSE 'changed' END,
       CAST(o.attempted AS BIGINT), CAST(o.made AS BIGINT), CAST(n.attempted AS BIGINT), CAST(n.made AS BIGINT)
FROM old o FULL JOIN new n ON o.season = n.season AND o.player_name IS NOT DISTINCT FROM n.player_name
WHERE o.attempted IS DISTINCT FROM n.attempted OR o.made IS DISTINCT FROM n.made
"""

# Batches end where the full loads end: the player and plays tables.
PLAYER_INCREMENTAL_MERGE_SQL = "SELECT * FROM player"
PLAYS_INCREMENTAL_BY_ARRIVAL_SQL = "SELECT * FROM plays"
