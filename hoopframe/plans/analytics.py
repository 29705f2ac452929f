"""Season, team and player analyses over the curated tables.

All are declarative DataFrame plans: aggregations are partially combined
before each shuffle, per-player windows sort one player's lines at a time,
and exact percentiles are read off a small per-season distribution rather
than by sorting every game in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopframe.functions import distinct_sorted, parse_dmy
from hoopframe.operators.dominance import unbeaten
from hoopframe.operators.frequent_sets import frequent_sets
from hoopframe.operators.level_changes import level_changes
from hoopframe.operators.rows import rank_desc, top_n_with_ties
from hoopframe.operators.sequences import longest_run, runs_of_equal, trailing_mean


def _team_sides(game: DataFrame) -> DataFrame:
    """Each game once for its home team and once for its visitor, with the
    team's own score and the opponent's."""
    home = game.select(F.col("home_team_id").alias("team_id"), "season",
                       F.col("points_home").alias("own"),
                       F.col("points_away").alias("opp"))
    away = game.select(F.col("visitor_team_id").alias("team_id"), "season",
                       F.col("points_away").alias("own"),
                       F.col("points_home").alias("opp"))
    return home.unionByName(away)


def team_season_record(game: DataFrame) -> DataFrame:
    """Games, wins, losses, points for and against per team and season,
    home and away together; a NULL or tied score counts in games only."""
    return (_team_sides(game).groupBy("team_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("own") > F.col("opp")).alias("wins"),
                 F.count_if(F.col("own") < F.col("opp")).alias("losses"),
                 F.sum("own").alias("points_for"),
                 F.sum("opp").alias("points_against")))


def league_standings(game: DataFrame, team: DataFrame) -> DataFrame:
    """Teams of each league and season ranked by share of decided games won;
    ties share a rank and leave gaps."""
    records = (team_season_record(game)
               .where((F.col("wins") + F.col("losses")) > 0)
               .join(team.select("team_id", "league_id"), "team_id"))
    with_pct = records.withColumn(
        "win_pct", F.col("wins").cast("double")
        / (F.col("wins") + F.col("losses")).cast("double"))
    return with_pct.select(
        "league_id", "season", "team_id", "wins", "losses", "win_pct",
        rank_desc(["league_id", "season"], "win_pct").alias("rank"))


def unbeaten_player_seasons(totals: DataFrame) -> DataFrame:
    """Player seasons that no other one beats on games, points per game and free-throw
    percentage, from the totals per player and season."""
    measures = totals.where((F.col("games_played") > 0) & (F.col("ft_attempted") > 0)
                            & F.col("ft_made").isNotNull()).select(
        "player_id", "season", "games_played",
        (F.col("points").cast("double") / F.col("games_played")).alias("points_per_game"),
        (100.0 * (F.col("ft_made").cast("double") / F.col("ft_attempted"))).alias("percentage"))
    best = unbeaten(measures.withColumn("games", F.col("games_played").cast("double")),
                    ["games", "points_per_game", "percentage"])
    return best.select(*measures.columns)


def frequent_player_groups(plays: DataFrame, min_games: int = 20) -> DataFrame:
    """``players, games``: every set of two or more players who took part in at least
    ``min_games`` games together for the same team."""
    took_part = plays.where(F.col("player_points").isNotNull())
    return frequent_sets(took_part, ["game_id", "team_id"], "player_id", min_games).select(
        F.col("items").alias("players"), F.col("times").alias("games"))


def points_with_subtotals(game: DataFrame, team: DataFrame) -> DataFrame:
    """Points, games and teams by league, season and team, with subtotals per season and
    league and a grand total.

    A game between two listed teams has two scores.  The visitor's is marked where it would
    count the game again for the team, the league or the whole, so games are sums as well and
    all levels come from one small table of team seasons.
    """
    listed = team.select("team_id", "league_id").distinct()
    home = listed.select(F.col("team_id").alias("home_team_id"), F.col("league_id").alias("home_league"))
    visitor = listed.select(F.col("team_id").alias("visitor_team_id"),
                            F.col("league_id").alias("visitor_league"))
    sides = game.join(home, "home_team_id", "left").join(visitor, "visitor_team_id", "left")
    home_counts = F.col("home_league").isNotNull() & F.col("points_home").isNotNull()

    def side(name: str, points: str, *again) -> Column:
        games = [(~a).cast("int").alias(level) for a, level in
                 zip(again, ("team_games", "league_games", "all_games"), strict=True)]
        return F.struct(F.col(f"{name}_league").alias("league_id"), F.col(f"{name}_team_id").alias("team_id"),
                        F.col(points).alias("points"), *games)

    never = F.lit(False)
    same_team = home_counts & (F.col("home_team_id") == F.col("visitor_team_id"))
    same_league = home_counts & F.coalesce(F.col("home_league") == F.col("visitor_league"), never)
    scores = sides.select("season", F.inline(F.array(
        side("home", "points_home", never, never, never),
        side("visitor", "points_away", same_team, same_league, home_counts))))
    seasons = (scores.where(F.col("league_id").isNotNull() & F.col("points").isNotNull())
               .groupBy("league_id", "season", "team_id")
               .agg(*[F.sum(c).alias(c) for c in ("points", "team_games", "league_games", "all_games")])
               .withColumn("team", F.col("team_id")))
    keys = ["league_id", "season", "team_id"]
    totals = seasons.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        F.grouping_id().alias("level"), F.sum("points").alias("points"),
        *[F.sum(c).alias(c) for c in ("team_games", "league_games", "all_games")],
        F.count_distinct("team").alias("teams"))
    level = F.col("level")
    return totals.select(
        F.when(level == 0, "team").when(level == 1, "season").when(level == 3, "league")
        .otherwise("all").alias("level"), *keys, "points",
        F.when(level == 0, F.col("team_games")).when(level == 7, F.col("all_games"))
        .otherwise(F.col("league_games")).alias("games"), "teams").where(F.col("points").isNotNull())


def season_standings_history(game: DataFrame, team: DataFrame) -> DataFrame:
    """Standings of every league after each day on which one of its teams played
    a dated, decided game.

    Every team of a league and season gets a row for each of these days, which is
    what the result holds, and its wins and losses are added up over them; teams
    without a game so far are left out.
    """
    decided = (game.where(F.col("game_date_est").isNotNull()
                          & (F.col("points_home") != F.col("points_away")))
               .withColumn("home_won", (F.col("points_home") > F.col("points_away")).cast("int")))
    results = decided.select(F.col("home_team_id").alias("team_id"), "season",
                             F.col("game_date_est").alias("game_date"), F.col("home_won").alias("won"))
    results = results.unionByName(decided.select(
        F.col("visitor_team_id").alias("team_id"), "season",
        F.col("game_date_est").alias("game_date"), (1 - F.col("home_won")).alias("won")))
    league = ["league_id", "season"]
    daily = (results.join(team.select("team_id", "league_id"), "team_id")
             .groupBy(*league, "team_id", "game_date")
             .agg(F.sum("won").alias("_won"), F.sum(1 - F.col("won")).alias("_lost")))
    days = daily.select(*league, "game_date").distinct()
    so_far = Window.partitionBy(*league, "team_id").orderBy("game_date")
    table = (days.join(daily.select(*league, "team_id").distinct(), league)
             .join(daily, [*league, "team_id", "game_date"], "left")
             .withColumn("wins", F.coalesce(F.sum("_won").over(so_far), F.lit(0)))
             .withColumn("losses", F.coalesce(F.sum("_lost").over(so_far), F.lit(0)))
             .where(F.col("wins") + F.col("losses") > 0)
             .withColumn("win_pct", F.col("wins").cast("double") / (F.col("wins") + F.col("losses"))))
    return table.select(*league, "game_date", "team_id", "wins", "losses", "win_pct",
                        rank_desc([*league, "game_date"], "win_pct").alias("rank"))


def _scored(game: DataFrame) -> DataFrame:
    return game.where(F.col("points_home").isNotNull()
                      & F.col("points_away").isNotNull())


def home_advantage_by_season(game: DataFrame) -> DataFrame:
    """Share of scored games the home team won, and the mean home margin."""
    margin = F.col("points_home") - F.col("points_away")
    return (_scored(game).groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(margin > 0).alias("home_wins"),
                 F.avg(margin.cast("double")).alias("mean_margin"))
            .select("season", "games", "home_wins",
                    (F.col("home_wins") / F.col("games")).alias("home_win_rate"),
                    "mean_margin"))


def head_to_head_records(game: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, written with the
    smaller id first."""
    home_first = F.col("home_team_id") <= F.col("visitor_team_id")
    a_pts = F.when(home_first, F.col("points_home")).otherwise(F.col("points_away"))
    b_pts = F.when(home_first, F.col("points_away")).otherwise(F.col("points_home"))
    return (game.select(
                F.least("home_team_id", "visitor_team_id").alias("team_a"),
                F.greatest("home_team_id", "visitor_team_id").alias("team_b"),
                a_pts.alias("a_pts"), b_pts.alias("b_pts"))
            .groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.col("a_pts") > F.col("b_pts")).alias("a_wins"),
                 F.count_if(F.col("b_pts") > F.col("a_pts")).alias("b_wins"),
                 F.count_if(F.col("a_pts").isNull() | F.col("b_pts").isNull()
                            | (F.col("a_pts") == F.col("b_pts"))).alias("no_result")))


def lines_with_season(plays: DataFrame, game: DataFrame) -> DataFrame:
    """Curated lines with their game's season."""
    return plays.join(game.select("game_id", "season"), "game_id")


def lines_with_date(plays: DataFrame, game: DataFrame) -> DataFrame:
    """Curated lines with their game's date, lines of undated games left out."""
    dates = (game.select("game_id", F.col("game_date_est").alias("game_date"))
                 .where(F.col("game_date").isNotNull()))
    return plays.join(dates, "game_id")


def _line_totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"),
            F.sum("player_points").alias("points"),
            F.sum("free_throws_successful").alias("ft_made"),
            F.sum("free_throws_attempted").alias("ft_attempted")]


def player_season_totals(plays: DataFrame, game: DataFrame) -> DataFrame:
    """Per player and season: lines, games played, points, free throws and
    distinct teams."""
    lines = lines_with_season(plays, game)
    totals = _line_totals()
    return (lines.groupBy("player_id", "season")
            .agg(totals[0], F.count("player_points").alias("games_played"),
                 *totals[1:], F.count_distinct("team_id").alias("teams")))


def player_career_totals(player: DataFrame, plays: DataFrame,
                         game: DataFrame) -> DataFrame:
    """Career totals per player with the player's current name."""
    careers = (lines_with_season(plays, game).groupBy("player_id")
               .agg(F.count_distinct("season").alias("seasons"),
                    F.min("season").alias("first_season"),
                    F.max("season").alias("last_season"), *_line_totals()))
    return careers.join(player.select("player_id", "player_name"),
                        "player_id").select(
        "player_id", "player_name", "seasons", "first_season", "last_season",
        "lines", "points", "ft_made", "ft_attempted")


def top_scorers_per_season(player: DataFrame, plays: DataFrame,
                           game: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring players of each season, ties kept."""
    points = (lines_with_season(plays, game)
              .groupBy("season", "player_id")
              .agg(F.sum("player_points").alias("points"))
              .where(F.col("points").isNotNull()))
    top = top_n_with_ties(points, ["season"], "points", n)
    return top.join(player.select("player_id", "player_name"), "player_id",
                    "left").select("season", "player_id", "player_name",
                                   "points", "rank")


def game_top_scorers(plays: DataFrame) -> DataFrame:
    """Every line whose points equal its game's maximum, ties kept."""
    best = F.max("player_points").over(Window.partitionBy("game_id"))
    return (plays.select("game_id", "team_id", "player_id", "player_points")
            .withColumn("_best", best)
            .where(F.col("player_points") == F.col("_best"))
            .drop("_best"))


def players_multi_team_same_season(plays: DataFrame,
                                   game: DataFrame) -> DataFrame:
    """Player ids with lines for two or more teams within one season."""
    return (lines_with_season(plays, game).groupBy("player_id", "season")
            .agg(distinct_sorted("team_id").alias("team_ids"))
            .withColumn("teams", F.size("team_ids").cast("bigint"))
            .where(F.col("teams") > 1)
            .select("player_id", "season", "teams", "team_ids"))


def namesake_players(player: DataFrame) -> DataFrame:
    """Names held by more than one player id, compared exactly."""
    return (player.where(F.col("player_name").isNotNull())
            .groupBy("player_name")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.array_sort(F.collect_list("player_id")).alias("player_ids"))
            .where(F.col("players") > 1))


def player_name_changes(player_raw: DataFrame) -> DataFrame:
    """Player ids listed under two or more distinct names."""
    return (player_raw.where(F.col("player_name").isNotNull())
            .groupBy("player_id")
            .agg(distinct_sorted("player_name").alias("names"))
            .withColumn("name_count", F.size("names").cast("bigint"))
            .where(F.col("name_count") > 1)
            .select("player_id", "name_count", "names"))


def games_without_lines(game: DataFrame, plays: DataFrame) -> DataFrame:
    """Games that no curated line refers to."""
    return (game.join(plays.select("game_id"), "game_id", "left_anti")
            .select("game_id", "season", "home_team_id", "visitor_team_id"))


def box_score_reconciliation(game: DataFrame, plays: DataFrame) -> DataFrame:
    """Each side's score in a scored game against its players' points."""
    line_points = plays.groupBy("game_id", "team_id").agg(
        F.sum("player_points").alias("line_points"))
    scored = _scored(game)
    sides = scored.select(
        "game_id", F.lit("home").alias("side"),
        F.col("home_team_id").alias("team_id"),
        F.col("points_home").alias("team_score")).unionByName(scored.select(
            "game_id", F.lit("visitor").alias("side"),
            F.col("visitor_team_id").alias("team_id"),
            F.col("points_away").alias("team_score")))
    return (sides.join(line_points, ["game_id", "team_id"], "left")
            .withColumn("matched", F.coalesce(
                F.col("team_score") == F.col("line_points"), F.lit(False)))
            .select("game_id", "side", "team_id", "team_score",
                    "line_points", "matched"))


PLAYER_ORDER = ["game_date", "game_id", "team_id"]


def rolling_player_points(plays: DataFrame, game: DataFrame,
                          window_lines: int = 10) -> DataFrame:
    """Mean of the non-NULL points over each line and the player's
    ``window_lines - 1`` preceding lines, in game-date order.

    Computed from running totals over range-partitioned lines, so even a
    player holding a large share of all lines is spread over many tasks.
    """
    lines = lines_with_date(plays, game).select(
        "game_id", "team_id", "player_id", "game_date", "player_points")
    return trailing_mean(lines, "player_id", PLAYER_ORDER, "player_points",
                         window_lines, "rolling_points").select(
        "game_id", "team_id", "player_id", "game_date", "rolling_points")


def scoring_streaks(plays: DataFrame, game: DataFrame,
                    threshold: int = 20) -> DataFrame:
    """Each player's longest run of consecutive lines with at least
    ``threshold`` points, and the game that started its earliest such run."""
    lines = lines_with_date(plays, game)
    hit = F.coalesce(F.col("player_points") >= F.lit(threshold), F.lit(False))
    return longest_run(lines, "player_id", PLAYER_ORDER, hit,
                       start_value="game_id").select(
        "player_id", F.col("length").alias("longest"),
        F.col("start_value").alias("start_game_id"))


def scoring_level_changes(plays: DataFrame, game: DataFrame, min_gain: int = 100) -> DataFrame:
    """The lines from which on a player scored at a lastingly different level, with the
    mean points of the levels before and after.  Lines without points or date are left out."""
    scored = (lines_with_date(plays.where(F.col("player_points").isNotNull()), game)
              .select("player_id", "game_id", "team_id", "game_date", "player_points"))
    changes = level_changes(scored, "player_id", ["game_date", "game_id", "team_id"],
                            "player_points", min_gain)
    return changes.select("player_id", "game_id", "team_id", "game_date", "mean_before", "mean_after")


def player_team_stints(plays: DataFrame, game: DataFrame) -> DataFrame:
    """Each player's career split into runs of consecutive lines with the
    same team."""
    lines = lines_with_date(plays, game).select("player_id", *PLAYER_ORDER)
    stints = runs_of_equal(lines, "player_id", PLAYER_ORDER, "team_id",
                           run_col="stint_no")
    return (stints.groupBy("player_id", "stint_no", "team_id")
            .agg(F.min("game_date").alias("first_date"),
                 F.max("game_date").alias("last_date"),
                 F.count(F.lit(1)).alias("lines"))
            .select("player_id", F.col("stint_no").cast("int").alias("stint_no"),
                    "team_id", "first_date", "last_date", "lines"))


def team_roster_sizes(plays: DataFrame, game: DataFrame) -> DataFrame:
    """Distinct players, and distinct players with points, per team and
    season.  Counting (team, season, player) first makes both distinct counts
    plain counts over a table already reduced on every task."""
    per_player = (lines_with_season(plays, game)
                  .groupBy("team_id", "season", "player_id")
                  .agg(F.max(F.col("player_points").isNotNull()).alias("played")))
    return per_player.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if("played").alias("players_played"))


def _nearest_rank(value: str, p: float) -> Column:
    """Smallest value whose cumulative count reaches p of the group."""
    return F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_n"), F.col(value)))


def margin_percentiles_by_season(game: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of the winning margin.

    Margins take few distinct values, so the per-season distribution of
    (margin, count) is small: percentiles come from a cumulative sum over it,
    with no global sort of the games.
    """
    margins = _scored(game).select(
        "season", F.abs(F.col("points_home") - F.col("points_away"))
        .alias("margin"))
    dist = margins.groupBy("season", "margin").agg(
        F.count(F.lit(1)).alias("_count"))
    w = Window.partitionBy("season").orderBy("margin")
    dist = (dist.withColumn("_cum", F.sum("_count").over(
                w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("_n", F.sum("_count").over(Window.partitionBy("season"))))
    return dist.groupBy("season").agg(
        F.first("_n").alias("games"),
        _nearest_rank("margin", 0.5).alias("p50"),
        _nearest_rank("margin", 0.9).alias("p90"))


def game_dates_from_raw(game_raw: DataFrame) -> DataFrame:
    """Each raw game's date, the earliest valid one among its rows, and its
    season.  Games without any valid date are left out."""
    return (game_raw.groupBy("game_id")
            .agg(F.min(parse_dmy("game_date_est")).alias("game_date"),
                 F.min("season").alias("season"))
            .where(F.col("game_date").isNotNull()))


def late_arrival_summary(plays_raw: DataFrame, game_raw: DataFrame,
                         late_days: int = 2) -> DataFrame:
    """Per game season: raw lines, lines received more than ``late_days``
    days after the midnight starting their game's date, and the largest lag
    in whole days."""
    lines = plays_raw.select("game_id", "received_at").join(
        game_dates_from_raw(game_raw), "game_id")
    cutoff = (F.col("game_date").cast("timestamp_ntz")
              + F.make_dt_interval(days=F.lit(late_days)))
    return lines.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("received_at") > cutoff).alias("late_lines"),
        F.max(F.datediff(F.to_date("received_at"), F.col("game_date")))
        .cast("int").alias("max_lag_days"))


# Reference SQL (DuckDB dialect); each follows the curated-table CTEs.
_SIDES_SQL = """
, sides AS (
  SELECT home_team_id AS team_id, season, points_home AS own, points_away AS opp FROM game
  UNION ALL
  SELECT visitor_team_id AS team_id, season, points_away AS own, points_home AS opp FROM game
), record AS (
  SELECT team_id, season, COUNT(*) AS games,
         COUNT(*) FILTER (WHERE own > opp) AS wins,
         COUNT(*) FILTER (WHERE own < opp) AS losses,
         CAST(SUM(own) AS BIGINT) AS points_for,
         CAST(SUM(opp) AS BIGINT) AS points_against
  FROM sides GROUP BY team_id, season
)
"""

TEAM_SEASON_RECORD_SQL = _SIDES_SQL + "SELECT * FROM record"

LEAGUE_STANDINGS_SQL = _SIDES_SQL + """
, pct AS (
  SELECT t.league_id, r.season, r.team_id, r.wins, r.losses,
         CAST(r.wins AS DOUBLE) / (r.wins + r.losses) AS win_pct
  FROM record r JOIN team t ON t.team_id = r.team_id
  WHERE r.wins + r.losses > 0
)
SELECT *, CAST(rank() OVER (PARTITION BY league_id, season ORDER BY win_pct DESC) AS INTEGER) AS rank
FROM pct
"""

SEASON_STANDINGS_HISTORY_SQL = """
, results AS (
  SELECT t.league_id, g.season, g.game_date_est AS game_date, t.team_id,
         (g.points_home > g.points_away) = (g.home_team_id = t.team_id) AS won
  FROM game g JOIN team t ON t.team_id IN (g.home_team_id, g.visitor_team_id)
  WHERE g.game_date_est IS NOT NULL AND g.points_home <> g.points_away
), days AS (SELECT DISTINCT league_id, season, game_date FROM results)
, standing AS (
  SELECT d.league_id, d.season, d.game_date, r.team_id,
         COUNT(*) FILTER (WHERE r.won) AS wins, COUNT(*) FILTER (WHERE NOT r.won) AS losses
  FROM days d JOIN results r
    ON r.league_id = d.league_id AND r.season = d.season AND r.game_date <= d.game_date
  GROUP BY ALL
)
SELECT *, CAST(wins AS DOUBLE) / (wins + losses) AS win_pct,
       CAST(rank() OVER (PARTITION BY league_id, season, game_date
                         ORDER BY CAST(wins AS DOUBLE) / (wins + losses) DESC) AS INTEGER) AS rank
FROM standing
"""

HOME_ADVANTAGE_BY_SEASON_SQL = """
SELECT season, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE points_home > points_away) AS home_wins,
       CAST(COUNT(*) FILTER (WHERE points_home > points_away) AS DOUBLE) / COUNT(*) AS home_win_rate,
       AVG(CAST(points_home - points_away AS DOUBLE)) AS mean_margin
FROM game WHERE points_home IS NOT NULL AND points_away IS NOT NULL
GROUP BY season
"""

HEAD_TO_HEAD_RECORDS_SQL = """
, pairs AS (
  SELECT least(home_team_id, visitor_team_id) AS team_a,
         greatest(home_team_id, visitor_team_id) AS team_b,
         CASE WHEN home_team_id <= visitor_team_id THEN points_home ELSE points_away END AS a_pts,
         CASE WHEN home_team_id <= visitor_team_id THEN points_away ELSE points_home END AS b_pts
  FROM game
)
SELECT team_a, team_b, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE a_pts > b_pts) AS a_wins,
       COUNT(*) FILTER (WHERE b_pts > a_pts) AS b_wins,
       COUNT(*) FILTER (WHERE a_pts IS NULL OR b_pts IS NULL OR a_pts = b_pts) AS no_result
FROM pairs GROUP BY team_a, team_b
"""

POINTS_WITH_SUBTOTALS_SQL = """
, score AS (
  SELECT league_id, season, team_id, game_id, points FROM (
    SELECT game_id, season, home_team_id AS team_id, points_home AS points FROM game
    UNION ALL SELECT game_id, season, visitor_team_id, points_away FROM game)
  JOIN (SELECT DISTINCT team_id, league_id FROM team) USING (team_id)
  WHERE points IS NOT NULL
)
SELECT CASE GROUPING(league_id, season, team_id) WHEN 0 THEN 'team' WHEN 1 THEN 'season'
            WHEN 3 THEN 'league' ELSE 'all' END, league_id, season, team_id,
       CAST(SUM(points) AS BIGINT), COUNT(DISTINCT game_id), COUNT(DISTINCT team_id)
FROM score GROUP BY ROLLUP (league_id, season, team_id) HAVING COUNT(*) > 0
"""

PLAYER_SEASON_TOTALS_SQL = """
SELECT p.player_id, g.season, COUNT(*) AS lines, COUNT(p.player_points) AS games_played,
       CAST(SUM(p.player_points) AS BIGINT) AS points,
       CAST(SUM(p.free_throws_successful) AS BIGINT) AS ft_made,
       CAST(SUM(p.free_throws_attempted) AS BIGINT) AS ft_attempted,
       COUNT(DISTINCT p.team_id) AS teams
FROM plays p JOIN game g ON g.game_id = p.game_id
GROUP BY p.player_id, g.season
"""

# Follows the curated tables; the totals are those of PLAYER_SEASON_TOTALS_SQL.
UNBEATEN_PLAYER_SEASONS_SQL = f"""
, measured AS (
  SELECT player_id, season, games_played, points / games_played AS points_per_game,
         100 * (ft_made / ft_attempted) AS percentage
  FROM ({PLAYER_SEASON_TOTALS_SQL})
  WHERE games_played > 0 AND ft_attempted > 0 AND ft_made IS NOT NULL
)
SELECT * FROM measured a WHERE NOT EXISTS (
  SELECT 1 FROM measured b
  WHERE b.games_played >= a.games_played AND b.points_per_game >= a.points_per_game
    AND b.percentage >= a.percentage
    AND (b.games_played > a.games_played OR b.points_per_game > a.points_per_game
         OR b.percentage > a.percentage))
"""

PLAYER_CAREER_TOTALS_SQL = """
SELECT p.player_id, pl.player_name, COUNT(DISTINCT g.season) AS seasons,
       MIN(g.season) AS first_season, MAX(g.season) AS last_season, COUNT(*) AS lines,
       CAST(SUM(p.player_points) AS BIGINT) AS points,
       CAST(SUM(p.free_throws_successful) AS BIGINT) AS ft_made,
       CAST(SUM(p.free_throws_attempted) AS BIGINT) AS ft_attempted
FROM plays p JOIN game g ON g.game_id = p.game_id
JOIN player pl ON pl.player_id = p.player_id
GROUP BY p.player_id, pl.player_name
"""

TOP_SCORERS_PER_SEASON_SQL = """
, pts AS (
  SELECT g.season, p.player_id, CAST(SUM(p.player_points) AS BIGINT) AS points
  FROM plays p JOIN game g ON g.game_id = p.game_id
  GROUP BY g.season, p.player_id HAVING SUM(p.player_points) IS NOT NULL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY points DESC) AS INTEGER) AS rank FROM pts
)
SELECT r.season, r.player_id, pl.player_name, r.points, r.rank
FROM ranked r LEFT JOIN player pl ON pl.player_id = r.player_id
WHERE r.rank <= 10
"""

GAME_TOP_SCORERS_SQL = """
SELECT game_id, team_id, player_id, player_points FROM (
  SELECT *, MAX(player_points) OVER (PARTITION BY game_id) AS best FROM plays
) AS x WHERE player_points = best
"""

PLAYERS_MULTI_TEAM_SAME_SEASON_SQL = """
SELECT p.player_id, g.season, COUNT(DISTINCT p.team_id) AS teams,
       list_sort(list(DISTINCT p.team_id)) AS team_ids
FROM plays p JOIN game g ON g.game_id = p.game_id
GROUP BY p.player_id, g.season HAVING COUNT(DISTINCT p.team_id) > 1
"""

NAMESAKE_PLAYERS_SQL = """
SELECT player_name, COUNT(*) AS players, list_sort(list(player_id)) AS player_ids
FROM player WHERE player_name IS NOT NULL
GROUP BY player_name HAVING COUNT(*) > 1
"""

PLAYER_NAME_CHANGES_SQL = """
SELECT player_id, COUNT(DISTINCT player_name) AS name_count,
       list_sort(list(DISTINCT player_name)) AS names
FROM player_raw WHERE player_name IS NOT NULL
GROUP BY player_id HAVING COUNT(DISTINCT player_name) > 1
"""

GAMES_WITHOUT_LINES_SQL = """
SELECT game_id, season, home_team_id, visitor_team_id FROM game
WHERE game_id NOT IN (SELECT game_id FROM plays)
"""

BOX_SCORE_RECONCILIATION_SQL = """
, lp AS (
  SELECT game_id, team_id, CAST(SUM(player_points) AS BIGINT) AS line_points
  FROM plays GROUP BY game_id, team_id
), sides AS (
  SELECT game_id, 'home' AS side, home_team_id AS team_id, points_home AS team_score
  FROM game WHERE points_home IS NOT NULL AND points_away IS NOT NULL
  UNION ALL
  SELECT game_id, 'visitor', visitor_team_id, points_away
  FROM game WHERE points_home IS NOT NULL AND points_away IS NOT NULL
)
SELECT s.game_id, s.side, s.team_id, s.team_score, lp.line_points,
       coalesce(s.team_score = lp.line_points, false) AS matched
FROM sides s LEFT JOIN lp ON lp.game_id = s.game_id AND lp.team_id = s.team_id
"""

ROLLING_PLAYER_POINTS_SQL = """
SELECT p.game_id, p.team_id, p.player_id, g.game_date_est AS game_date,
       AVG(CAST(p.player_points AS DOUBLE)) OVER (
         PARTITION BY p.player_id ORDER BY g.game_date_est, p.game_id, p.team_id
         ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_points
FROM plays p JOIN game g ON g.game_id = p.game_id
WHERE g.game_date_est IS NOT NULL
"""

SCORING_STREAKS_SQL = """
, ordered AS (
  SELECT p.player_id, p.game_id,
         coalesce(p.player_points >= 20, false) AS hit,
         row_number() OVER w AS pos,
         SUM(CASE WHEN coalesce(p.player_points >= 20, false) THEN 0 ELSE 1 END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS misses
  FROM plays p JOIN game g ON g.game_id = p.game_id
  WHERE g.game_date_est IS NOT NULL
  WINDOW w AS (PARTITION BY p.player_id ORDER BY g.game_date_est, p.game_id, p.team_id)
), streaks AS (
  SELECT player_id, misses, COUNT(*) AS len, MIN(pos) AS first_pos,
         arg_min(game_id, pos) AS start_game_id
  FROM ordered WHERE hit GROUP BY player_id, misses
), best AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY len DESC, first_pos) AS rn
  FROM streaks
)
SELECT player_id, CAST(len AS INTEGER) AS longest, start_game_id FROM best WHERE rn = 1
"""

PLAYER_TEAM_STINTS_SQL = """
, ordered AS (
  SELECT p.player_id, p.team_id, g.game_date_est AS game_date,
         CASE WHEN lag(p.team_id) OVER w = p.team_id THEN 0 ELSE 1 END AS changed,
         p.game_id
  FROM plays p JOIN game g ON g.game_id = p.game_id
  WHERE g.game_date_est IS NOT NULL
  WINDOW w AS (PARTITION BY p.player_id ORDER BY g.game_date_est, p.game_id, p.team_id)
), numbered AS (
  SELECT *, SUM(changed) OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint_no
  FROM ordered
)
SELECT player_id, CAST(stint_no AS INTEGER) AS stint_no, team_id,
       MIN(game_date) AS first_date, MAX(game_date) AS last_date, COUNT(*) AS lines
FROM numbered GROUP BY player_id, stint_no, team_id
"""

TEAM_ROSTER_SIZES_SQL = """
SELECT p.team_id, g.season, COUNT(DISTINCT p.player_id) AS players,
       COUNT(DISTINCT p.player_id) FILTER (WHERE p.player_points IS NOT NULL) AS players_played
FROM plays p JOIN game g ON g.game_id = p.game_id
GROUP BY p.team_id, g.season
"""

MARGIN_PERCENTILES_BY_SEASON_SQL = """
SELECT season, COUNT(*) AS games,
       CAST(quantile_disc(abs(points_home - points_away), 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(abs(points_home - points_away), 0.9) AS INTEGER) AS p90
FROM game WHERE points_home IS NOT NULL AND points_away IS NOT NULL
GROUP BY season
"""

LATE_ARRIVAL_SUMMARY_SQL = """
, gd AS (
  SELECT game_id, MIN(game_date_est) AS game_date, MIN(season) AS season FROM (
    SELECT game_id, CAST(season AS INTEGER) AS season,
      CASE WHEN regexp_matches(game_date_est, '^[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}$')
           THEN CAST(try_strptime(replace(game_date_est, '/', '-'), '%d-%m-%Y') AS DATE) END
        AS game_date_est
    FROM game_raw) AS x
  GROUP BY game_id HAVING MIN(game_date_est) IS NOT NULL
)
SELECT gd.season, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE r.received_at > CAST(gd.game_date AS TIMESTAMP) + INTERVAL 2 DAY) AS late_lines,
       CAST(MAX(CAST(r.received_at AS DATE) - gd.game_date) AS INTEGER) AS max_lag_days
FROM plays_raw r JOIN gd ON gd.game_id = r.game_id
GROUP BY gd.season
"""
