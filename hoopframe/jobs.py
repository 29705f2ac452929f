"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler calls.  Each reads the raw tables
and derives what it needs with the library.  Read-only jobs return a lazy
DataFrame and leave collecting, counting or writing to the caller; jobs
that write (loads, snapshots, extracts, quarantines, models) do so when
called, under a fresh folder in the shared work folder, and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hoopframe.plans import (
    activity,
    analytics,
    estimates,
    extracts,
    history,
    identity,
    incremental,
    loads,
    models,
    quality,
    ratings,
    report_sql,
    reports,
    snapshots,
)
from hoopframe.plans.curated import curated_from
from hoopframe.session import new_run_dir
from hoopframe.sources.delimited import LAYOUTS, rejected_lines, stage_lines
from hoopframe.sources.raw import RawTables
from hoopframe.sources.tableset import TableSet


def team_points_by_city(spark: SparkSession, data_dir: str,
                        nickname: str = "Thunderhawks") -> DataFrame:
    c = curated_from(spark, data_dir)
    return reports.team_points_by_city(c.team, c.game, c.plays, nickname)


def team_points_by_city_all_nicknames(spark: SparkSession,
                                      data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return reports.team_points_by_city_all_nicknames(c.team, c.game, c.plays)


def multi_team_players(spark: SparkSession, data_dir: str,
                       season1: str = "2019", season2: str = "2018") -> DataFrame:
    c = curated_from(spark, data_dir)
    return reports.multi_team_players(c.player, c.plays, c.team, c.game,
                                      season1, season2)


def multi_team_players_consecutive_seasons(spark: SparkSession,
                                           data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return reports.multi_team_players_consecutive_seasons(
        c.player, c.plays, c.team, c.game)


def free_throw_accuracy(spark: SparkSession, data_dir: str,
                        season: str = "2019") -> DataFrame:
    c = curated_from(spark, data_dir)
    return reports.free_throw_accuracy(c.player, c.plays, c.game, season)


def free_throw_accuracy_all_seasons(spark: SparkSession,
                                    data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return reports.free_throw_accuracy_all_seasons(c.player, c.plays, c.game)


def team_points_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return reports.team_points_by_venue(c.team, c.game)


def team_season_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.team_season_record(curated_from(spark, data_dir).game)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.league_standings(c.game, c.team)


def home_advantage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.home_advantage_by_season(curated_from(spark, data_dir).game)


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.head_to_head_records(curated_from(spark, data_dir).game)


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.player_season_totals(c.plays, c.game)


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.player_career_totals(c.player, c.plays, c.game)


def top_scorers_per_season(spark: SparkSession, data_dir: str,
                           n: int = 10) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.top_scorers_per_season(c.player, c.plays, c.game, n)


def game_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.game_top_scorers(curated_from(spark, data_dir).plays)


def players_multi_team_same_season(spark: SparkSession,
                                   data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.players_multi_team_same_season(c.plays, c.game)


def namesake_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.namesake_players(curated_from(spark, data_dir).player)


def player_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.player_name_changes(RawTables(spark, data_dir).player_raw)


def games_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.games_without_lines(c.game, c.plays)


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.box_score_reconciliation(c.game, c.plays)


def rolling_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.rolling_player_points(c.plays, c.game)


def scoring_streaks(spark: SparkSession, data_dir: str,
                    threshold: int = 20) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.scoring_streaks(c.plays, c.game, threshold)


def scoring_level_changes(spark: SparkSession, data_dir: str, min_gain: int = 100) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.scoring_level_changes(c.plays, c.game, min_gain)


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.player_team_stints(c.plays, c.game)


def team_roster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.team_roster_sizes(c.plays, c.game)


def margin_percentiles_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.margin_percentiles_by_season(
        curated_from(spark, data_dir).game)


def late_arrival_summary(spark: SparkSession, data_dir: str,
                         late_days: int = 2) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return analytics.late_arrival_summary(raw.plays_raw, raw.game_raw, late_days)


def game_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.game_key_conflicts(RawTables(spark, data_dir).game_raw)


def plays_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.plays_key_conflicts(raw.plays_raw, raw.player_raw)


def line_reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orphaned lines as a quarantine table under a fresh run
    folder and return it."""
    raw = RawTables(spark, data_dir)
    target = new_run_dir(spark, "quarantine/line_reference_gaps")
    quality.line_reference_gaps(raw.plays_raw, raw.player_raw, raw.game_raw,
                                raw.team_wide).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def games_with_unknown_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.games_with_unknown_teams(raw.game_raw, raw.team_wide)


def long_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.long_text_values(
        {name: getattr(raw, name) for name in quality.LOADED_TEXT_COLUMNS})


def parse_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parse_game_dates(RawTables(spark, data_dir).game_raw)


def raw_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.raw_repeat_counts(
        {name: getattr(raw, name) for name in quality.COUNTED_TABLES})


def _stage_extract(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Parse one kind of extract file, write its typed staging table and its
    rejected lines under a fresh run folder, and return the staging table."""
    target = new_run_dir(spark, f"extracts/{kind}")
    layout = LAYOUTS[kind]
    staging = stage_lines(RawTables(spark, data_dir).extract_lines, layout,
                          target)
    return spark.read.schema(
        T.StructType([T.StructField("file_name", T.StringType()),
                      T.StructField("line_no", T.LongType()),
                      *layout.schema.fields])).parquet(staging)


def parse_player_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_extract(spark, data_dir, "player")


def parse_game_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_extract(spark, data_dir, "game")


def parse_plays_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_extract(spark, data_dir, "plays")


def parse_team_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_extract(spark, data_dir, "team")


def extract_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bad extract lines, written as a quarantine table and read back."""
    target = new_run_dir(spark, "extracts/rejects")
    rejected_lines(RawTables(spark, data_dir).extract_lines) \
        .write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def trim_team_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trimmed team extract under a fresh run folder; return the
    exported line of each team."""
    path = new_run_dir(spark, "exports/team")
    return extracts.trim_team_export(RawTables(spark, data_dir).team_wide, path)


def _fresh_curated_store(spark: SparkSession):
    return loads.curated_store(spark, new_run_dir(spark, "curated"))


def load_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_team(_fresh_curated_store(spark), RawTables(spark, data_dir))


def load_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_player(_fresh_curated_store(spark), RawTables(spark, data_dir))


def load_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_game(_fresh_curated_store(spark), RawTables(spark, data_dir))


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_plays(_fresh_curated_store(spark), RawTables(spark, data_dir))


def load_from_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated tables from the archive's extract files and account for
    every line."""
    store = _fresh_curated_store(spark)
    return loads.load_from_extracts(store, RawTables(spark, data_dir).archive_lines,
                                    f"{store.root}/extracts")


def _published_tables(spark: SparkSession, data_dir: str):
    """The curated tables after a full load, which refuses faulty data."""
    store = _fresh_curated_store(spark)
    loads.load_all_curated(store, RawTables(spark, data_dir))
    return loads.curated_tables(store)


def load_all_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_all_curated(_fresh_curated_store(spark),
                                  RawTables(spark, data_dir))


def snapshot_tables(spark: SparkSession, data_dir: str,
                    namespace: str = "box_snapshots") -> DataFrame:
    return snapshots.snapshot_tables(
        spark, _published_tables(spark, data_dir), namespace,
        new_run_dir(spark, f"catalog/{namespace}"))


def snapshot_bucketed(spark: SparkSession, data_dir: str,
                      namespace: str = "box_snapshots_bucketed") -> DataFrame:
    return snapshots.snapshot_bucketed(
        spark, _published_tables(spark, data_dir), namespace,
        new_run_dir(spark, f"catalog/{namespace}"))


def snapshot_partitioned_by_season(spark: SparkSession, data_dir: str,
                                   namespace: str = "box_snapshots_by_season"
                                   ) -> DataFrame:
    return snapshots.snapshot_partitioned_by_season(
        spark, _published_tables(spark, data_dir), namespace,
        new_run_dir(spark, f"catalog/{namespace}"))


def published_reports(spark: SparkSession, data_dir: str, nickname: str = "Thunderhawks",
                      season1: str = "2019", season2: str = "2018",
                      season: str = "2019") -> DataFrame:
    """Publish the curated tables, then answer the three reports from them."""
    c = _published_tables(spark, data_dir)
    return reports.all_reports(c.team, c.player, c.game, c.plays, nickname,
                               (season1, season2), season)


def team_points_by_city_on_snapshots(spark: SparkSession, data_dir: str,
                                     nickname: str = "Thunderhawks",
                                     namespace: str = "box_snapshots_for_reports") -> DataFrame:
    """The city report read from freshly published bucketed snapshots."""
    snapshot_bucketed(spark, data_dir, namespace)
    team, game, plays = (spark.table(f"{namespace}.{name}") for name in ("team", "game", "plays"))
    return reports.team_points_by_city(team, game, plays, nickname)


def unbeaten_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unbeaten_player_seasons(player_season_totals(spark, data_dir))


def frequent_player_groups(spark: SparkSession, data_dir: str, min_games: int = 20) -> DataFrame:
    return analytics.frequent_player_groups(curated_from(spark, data_dir).plays, min_games)


def points_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.points_with_subtotals(c.game, c.team)


def active_players_by_day_range(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Summarise every game date, then answer ranges from the stored summaries."""
    c = curated_from(spark, data_dir)
    store = TableSet(spark, new_run_dir(spark, "active-days"), activity.ACTIVE_DAYS_SCHEMAS)
    activity.add_active_days(store, c.plays, c.game)
    return activity.active_players_by_day_range(store.read("active_days"), days)


def teammate_distance(spark: SparkSession, data_dir: str, player_id: int | None = None) -> DataFrame:
    return ratings.teammate_distance(curated_from(spark, data_dir).plays, player_id)


def season_standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return analytics.season_standings_history(c.game, c.team)


def apply_plays_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated tables, then upsert the correction feed into plays."""
    raw = RawTables(spark, data_dir)
    store = _fresh_curated_store(spark)
    loads.load_all_curated(store, raw)
    return incremental.upsert_corrections(store, raw.plays_corrections)


def refresh_reports_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the free-throw report of all seasons, bring it up to date with the
    correction feed, and list every figure that changed."""
    raw = RawTables(spark, data_dir)
    store = _fresh_curated_store(spark)
    loads.load_all_curated(store, raw)
    return incremental.refresh_free_throw_report(store, raw.plays_corrections)


def box_scores_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored request's box score as it stood at the time asked about."""
    raw, c = RawTables(spark, data_dir), curated_from(spark, data_dir)
    versions = history.player_line_history(c.plays, raw.plays_raw, raw.plays_corrections)
    return history.box_scores_as_of(raw.score_requests, c.game, versions)


def player_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each player line as a history table; return it."""
    raw = RawTables(spark, data_dir)
    target = new_run_dir(spark, "history/plays")
    history.player_line_history(curated_from(spark, data_dir).plays, raw.plays_raw,
                                raw.plays_corrections).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def daily_archive_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in games and lines in order of arrival, lines waiting for their game;
    return what each day brought."""
    raw = RawTables(spark, data_dir)
    store = TableSet(spark, new_run_dir(spark, "archive"), history.ARCHIVE_SCHEMAS)
    return history.update_archive(store, raw.game_raw, raw.plays_raw, raw.player_raw, raw.team_wide)


def approx_distinct_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_player_names(curated_from(spark, data_dir).player)


def approx_distinct_players_per_team_season(spark: SparkSession,
                                            data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return estimates.approx_distinct_players_per_team_season(c.plays, c.game)


def approx_points_quantiles_by_season(spark: SparkSession,
                                      data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return estimates.approx_points_quantiles_by_season(c.plays, c.game)


def heavy_hitter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.heavy_hitter_cities(RawTables(spark, data_dir).plays_raw)


def sampled_free_throw_rate_by_season(spark: SparkSession, data_dir: str,
                                      fraction: float = 0.1) -> DataFrame:
    c = curated_from(spark, data_dir)
    return estimates.sampled_free_throw_rate_by_season(c.plays, c.game, fraction)


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.teammate_components(curated_from(spark, data_dir).plays)


def win_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.win_graph_pagerank(curated_from(spark, data_dir).game)


def massey_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.massey_ratings(curated_from(spark, data_dir).game)


def team_strength_bradley_terry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.team_strength_bradley_terry(curated_from(spark, data_dir).game)


def player_impact_ratings(spark: SparkSession, data_dir: str, penalty: float = 100.0) -> DataFrame:
    c = curated_from(spark, data_dir)
    return ratings.player_impact_ratings(c.game, c.plays, penalty)


def elo_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.elo_team_ratings(curated_from(spark, data_dir).game)


def home_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and apply the home-win model; the fitted pipeline is kept
    under a fresh run folder."""
    c = curated_from(spark, data_dir)
    return models.home_win_model(c.game, new_run_dir(spark, "models/home_win"))


def player_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    return models.player_points_forecast(c.plays, c.game)


def player_archetype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.player_archetype_clusters(curated_from(spark, data_dir).plays)


def box_score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated_from(spark, data_dir)
    received = RawTables(spark, data_dir).plays_raw.select(
        "game_id", "team_id", "player_id", "player_points").distinct()
    return models.box_score_anomalies(c.plays, c.game, received)


def free_throw_skill_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.free_throw_skill_estimates(curated_from(spark, data_dir).plays)


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return identity.player_identity_resolution(raw.player_raw, raw.plays_raw)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.primary_key_violations(raw.player_raw, raw.team_wide,
                                          raw.game_raw, raw.plays_raw)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.foreign_key_orphans(raw.plays_raw, raw.player_raw,
                                       raw.game_raw, raw.team_wide)


def team_points_by_city_sql(spark: SparkSession, data_dir: str,
                            nickname: str = "Thunderhawks") -> DataFrame:
    """The city report run as SQL text with the nickname bound as a value."""
    return report_sql.run_report(curated_from(spark, data_dir),
                                 "team_points_by_city", nickname=nickname)
