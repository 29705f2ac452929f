"""Versions of player lines over time, and the daily state of the archive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.operators.integrity import key_violations, length_violations, orphans, require
from hoopframe.operators.rows import keep_matching
from hoopframe.plans.curated import GAME_COLUMNS, PLAY_COLUMNS, game_row_columns, play_row_columns
from hoopframe.plans.incremental import LINE_KEY, STATS, null_safe_on
from hoopframe.schemas import GAME, PLAYS, PLAYS_SPEC
from hoopframe.sources.tableset import TableSet


def player_line_history(plays: DataFrame, plays_raw: DataFrame,
                        corrections: DataFrame) -> DataFrame:
    """Every version of each player line with the time it was in force.

    A line starts when it was first received.  From then on its statistics are
    those of the latest correction received so far (ties to the larger
    correction_id), or its own; corrections that change nothing start no version.
    """
    first = plays_raw.groupBy(*LINE_KEY).agg(F.min("received_at").alias("first_received"))
    lines = plays.join(first, LINE_KEY)
    # A line's own statistics count as a correction older than all others: NULL
    # sorts below every time in a struct.
    own = lines.select(*LINE_KEY, F.col("first_received").alias("valid_from"), F.struct(
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("bigint").alias("correction_id"), *STATS).alias("state"))
    corrected = (corrections.join(lines.select(*LINE_KEY, "first_received"), LINE_KEY)
                 .select(*LINE_KEY, F.greatest("received_at", "first_received").alias("valid_from"),
                         F.struct("received_at", "correction_id", *STATS).alias("state")))
    states = (own.unionByName(corrected).groupBy(*LINE_KEY, "valid_from")
              .agg(F.max("state").alias("state")).select(*LINE_KEY, "valid_from", "state.*"))
    in_time = Window.partitionBy(*LINE_KEY).orderBy("valid_from")
    stats = F.struct(*STATS)
    return (states.withColumn("_before", F.lag(stats).over(in_time))
            .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(stats))
            .select(*LINE_KEY, F.row_number().over(in_time).alias("version"), *STATS, "valid_from",
                    F.lead("valid_from").over(in_time).alias("valid_to")))


def box_scores_as_of(requests: DataFrame, game: DataFrame, versions: DataFrame) -> DataFrame:
    """The box score of each request's game at ``as_of``, from the versions of its lines.

    A game's score only changes when a version starts, so it has a short list of states.
    Each request picks from its game's list: a game that many ask about is one row sent to
    their requests, and requests are never compared with lines.  A NULL ``as_of`` asks for
    the last state; before the first one, or for an unknown game, no line counts.
    """
    lines = versions.join(game.select("game_id", "home_team_id", "visitor_team_id"), "game_id")
    in_time = Window.partitionBy(*LINE_KEY).orderBy("version")
    before = F.lag("player_points").over(in_time)
    points = F.coalesce("player_points", F.lit(0)) - F.coalesce(before, F.lit(0))
    known = F.col("player_points").isNotNull().cast("int") - F.coalesce(before.isNotNull(), F.lit(False)).cast("int")
    home, visitor = (F.col("team_id") == F.col(side) for side in ("home_team_id", "visitor_team_id"))
    changes = {"lines": (F.col("version") == 1).cast("int"),
               "home_points": F.when(home, points), "home_known": F.when(home, known),
               "visitor_points": F.when(visitor, points), "visitor_known": F.when(visitor, known)}
    steps = (lines.select("game_id", "valid_from", *[c.alias(name) for name, c in changes.items()])
             .groupBy("game_id", "valid_from").agg(*[F.sum(name).alias(name) for name in changes]))
    so_far = Window.partitionBy("game_id").orderBy("valid_from")
    totals = {name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in changes}
    states = (steps.select("game_id", "valid_from", *[c.alias(name) for name, c in totals.items()])
              .groupBy("game_id").agg(F.sort_array(F.collect_list(F.struct(
                  "valid_from", "lines",
                  F.when(F.col("home_known") > 0, F.col("home_points")).alias("home_points"),
                  F.when(F.col("visitor_known") > 0, F.col("visitor_points")).alias("visitor_points"),
              ))).alias("states")))
    reached = F.filter("states", lambda s: F.col("as_of").isNull() | (s["valid_from"] <= F.col("as_of")))
    return (requests.join(states, "game_id", "left")
            .withColumn("state", F.try_element_at(reached, F.lit(-1)))
            .select("request_id", "game_id", "as_of", F.coalesce("state.lines", F.lit(0)).alias("lines"),
                    "state.home_points", "state.visitor_points"))


ARCHIVE_DAYS = T.StructType([
    T.StructField("arrival_date", T.DateType()),
    T.StructField("games_added", T.LongType()),
    T.StructField("lines_added", T.LongType()),
    T.StructField("lines_waiting", T.LongType())])
ARCHIVE_SCHEMAS = {
    "game": GAME, "plays": PLAYS, "archive_days": ARCHIVE_DAYS,
    "plays_waiting": T.StructType(PLAYS.fields + [T.StructField("received", T.DateType())])}
ARCHIVE_FEED = "archive by arrival day"


def update_archive(store: TableSet, game_raw: DataFrame, plays_raw: DataFrame,
                   player_raw: DataFrame, team_ids: DataFrame,
                   through: dt.date | None = None) -> DataFrame:
    """Take in games and player lines that arrived since the last update, up to
    ``through``, and return what each arrival day so far brought.

    A game enters on the day its first copy arrives.  A line enters on the day it
    arrives, or waits in ``plays_waiting`` until its game does, so no published
    line lacks its game.  All tables change in one commit, which also records the
    last day taken in: a stopped update can simply be run again.  Faulty keys,
    teams or texts raise an error and leave the tables as they were.
    """
    if "game" not in store.manifest():
        store.commit({name: [] for name in ARCHIVE_SCHEMAS}, note="empty tables")
    day, last = F.to_date("received_at"), store.progress(ARCHIVE_FEED)

    def arrived(rows: DataFrame) -> DataFrame:
        new = rows.withColumn("received", day)
        bounds = [F.col("received") > F.lit(dt.date.fromisoformat(last))] if last else []
        bounds += [F.col("received") <= F.lit(through)] if through else []
        return reduce(DataFrame.where, bounds, new)

    def unseen(rows: DataFrame, columns: list[str], *tables: str) -> DataFrame:
        firsts = rows.groupBy(*columns).agg(F.min("received").alias("received"))
        for known in map(store.read, tables):
            firsts = firsts.join(known, null_safe_on(firsts, known, columns), "left_anti")
        return firsts

    raw_games, raw_lines = arrived(game_raw), arrived(plays_raw)
    games = unseen(raw_games.select(*game_row_columns(), "received"), GAME_COLUMNS,
                   "game").checkpoint()
    lines = unseen(keep_matching(raw_lines.select(*play_row_columns(), "received"), player_raw,
                                 "player_id"), PLAY_COLUMNS, "plays", "plays_waiting")
    game_days = games.select("game_id", F.col("received").alias("game_day")).unionByName(
        store.read("game").select("game_id", F.lit("0001-01-01").cast("date").alias("game_day")))
    placed = (lines.unionByName(store.read("plays_waiting")).join(game_days, "game_id", "left")
              .withColumn("enters", F.when(F.col("game_day").isNotNull(),
                                           F.greatest("received", "game_day"))).checkpoint())
    entering, waiting = placed.where("enters IS NOT NULL"), placed.where("enters IS NULL")
    require({
        "game primary key": key_violations(store.read("game").unionByName(games.drop("received")),
                                           ["game_id"]),
        "plays primary key": key_violations(store.read("plays").select(*LINE_KEY).unionByName(
            placed.select(*LINE_KEY)), LINE_KEY),
        "plays team reference": orphans(placed, team_ids, "team_id"),
        "plays text length": length_violations(raw_lines, PLAYS_SPEC.text_columns)})

    def counted(rows: DataFrame, date: str, **counts: int) -> DataFrame:
        names = ("games_added", "lines_added", "lines_received")
        return rows.groupBy(F.col(date).alias("arrival_date")).agg(*[
            (F.count(F.lit(1)) * counts.get(name, 0)).alias(name) for name in names])

    # One row per day from here on, so the running total may sit in one task.
    held = store.manifest()["plays_waiting"][1]
    new_lines = placed if last is None else placed.where(
        F.col("received") > F.lit(dt.date.fromisoformat(last)))
    days = (reduce(DataFrame.unionByName, [
        counted(raw_games, "received"), counted(raw_lines, "received"),
        counted(games, "received", games_added=1), counted(entering, "enters", lines_added=1),
        counted(new_lines, "received", lines_received=1)])
        .where("arrival_date IS NOT NULL").groupBy("arrival_date")
        .agg(*[F.sum(c).alias(c) for c in ("games_added", "lines_added", "lines_received")])
        .withColumn("lines_waiting", held + F.sum(F.col("lines_received") - F.col("lines_added"))
                    .over(Window.orderBy("arrival_date"))))
    staged = {"archive_days": store.stage("archive_days", days), "game": store.stage("game", games),
              "plays": store.stage("plays", entering)}
    newest = store.read_paths("archive_days", [staged["archive_days"]]).agg(
        F.max("arrival_date")).first()[0]
    if newest is not None:
        tables = store.manifest()
        store.commit({name: tables[name][0] + [path] for name, path in staged.items()}
                     | {"plays_waiting": [store.stage("plays_waiting", waiting)]},
                     note="archive update", progress={ARCHIVE_FEED: newest.isoformat()})
    return store.read("archive_days")


# Reference SQL (DuckDB dialect), after the curated-table CTEs.
PLAYER_LINE_HISTORY_SQL = """
, line AS (
  SELECT p.*, s.first_received FROM plays p JOIN (
    SELECT game_id, team_id, player_id, MIN(received_at) AS first_received
    FROM plays_raw GROUP BY ALL) AS s USING (game_id, team_id, player_id)
), instant AS (
  SELECT game_id, team_id, player_id, first_received AS valid_from FROM line
  UNION
  SELECT game_id, team_id, player_id, c.received_at
  FROM plays_corrections c JOIN line USING (game_id, team_id, player_id)
  WHERE c.received_at > first_received
), state AS (
  SELECT i.*, c.correction_id, c.free_throws_successful AS s, c.free_throws_attempted AS a,
         c.player_points AS p
  FROM instant i LEFT JOIN plays_corrections c
    ON c.game_id = i.game_id AND c.team_id = i.team_id AND c.player_id = i.player_id
   AND c.received_at <= i.valid_from
  QUALIFY row_number() OVER (PARTITION BY i.game_id, i.team_id, i.player_id, i.valid_from
                             ORDER BY c.received_at DESC NULLS LAST, c.correction_id DESC) = 1
), filled AS (
  SELECT l.game_id, l.team_id, l.player_id, valid_from,
         CASE WHEN correction_id IS NULL THEN free_throws_successful ELSE s END AS s,
         CASE WHEN correction_id IS NULL THEN free_throws_attempted ELSE a END AS a,
         CASE WHEN correction_id IS NULL THEN player_points ELSE p END AS p
  FROM state JOIN line l USING (game_id, team_id, player_id)
), changed AS (
  SELECT * FROM filled
  WINDOW w AS (PARTITION BY game_id, team_id, player_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR lag(s) OVER w IS DISTINCT FROM s
       OR lag(a) OVER w IS DISTINCT FROM a OR lag(p) OVER w IS DISTINCT FROM p
)
SELECT game_id, team_id, player_id, row_number() OVER w AS version, s, a, p, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY game_id, team_id, player_id ORDER BY valid_from)
"""

# Follows PLAYER_LINE_HISTORY_SQL without its final query.
BOX_SCORES_AS_OF_SQL = PLAYER_LINE_HISTORY_SQL.rpartition("SELECT game_id, team_id")[0] + """
, version AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY game_id, team_id, player_id
                                   ORDER BY valid_from) AS valid_to
  FROM changed
)
SELECT r.request_id, r.game_id, r.as_of, COUNT(v.player_id),
       CAST(SUM(v.p) FILTER (v.team_id = g.home_team_id) AS BIGINT),
       CAST(SUM(v.p) FILTER (v.team_id = g.visitor_team_id) AS BIGINT)
FROM score_requests r LEFT JOIN game g ON g.game_id = r.game_id
LEFT JOIN version v ON v.game_id = r.game_id
 AND (v.valid_from <= r.as_of OR r.as_of IS NULL)
 AND (v.valid_to IS NULL OR v.valid_to > r.as_of)
GROUP BY ALL
"""

DAILY_ARCHIVE_UPDATE_SQL = """
, game_day AS (
  SELECT game_id, MIN(received_at)::DATE AS entered FROM game_raw GROUP BY game_id
), line AS (
  SELECT MIN(r.received_at)::DATE AS received, MIN(g.entered) AS game_entered
  FROM plays p JOIN plays_raw r USING (game_id, team_id, player_id)
  LEFT JOIN game_day g ON g.game_id = p.game_id
  GROUP BY p.game_id, p.team_id, p.player_id
), day AS (
  SELECT received_at::DATE AS d FROM game_raw UNION SELECT received_at::DATE FROM plays_raw
), per_day AS (
  SELECT d, (SELECT COUNT(*) FROM game_day WHERE entered = d) AS games,
         (SELECT COUNT(*) FROM line WHERE greatest(received, game_entered) = d) AS entered,
         (SELECT COUNT(*) FROM line WHERE received = d) AS received
  FROM day WHERE d IS NOT NULL
)
SELECT d, games, entered, CAST(SUM(received - entered) OVER (ORDER BY d) AS BIGINT) FROM per_day
"""
