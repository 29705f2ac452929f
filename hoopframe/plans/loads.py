"""Load pipelines: raw extracts to the curated table set.

Every load follows the same steps: stage the curated rows in an unpublished
folder, run the key, reference and length checks (on the staged rows where
the check concerns them, on the raw rows for text lengths and dates), and
publish with one commit only if every check passes.  A failed check raises
``IntegrityError`` and leaves the published tables unchanged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.operators.integrity import key_violations, require
from hoopframe.operators.rows import split_by_doubt
from hoopframe.plans import curated as C
from hoopframe.schemas import CURATED_SPECS, FREE_THROW_REPORT, LOAD_ORDER, PLAYS_CORRECTIONS
from hoopframe.sources.raw import RawTables
from hoopframe.sources.delimited import LAYOUTS, check_lines
from hoopframe.sources.tableset import TableSet


def curated_store(spark: SparkSession, root: str) -> TableSet:
    """The curated player, team, game and plays tables published at root, with the
    corrections applied to the lines, those that matched none and the free-throw report."""
    schemas = {name: spec.schema for name, spec in CURATED_SPECS.items()}
    return TableSet(spark, root, schemas | {"corrections": PLAYS_CORRECTIONS,
                                            "corrections_rejected": PLAYS_CORRECTIONS,
                                            "free_throw_report": FREE_THROW_REPORT})


def _stage_player(store: TableSet, raw: RawTables):
    path = store.stage("player", C.curate_player(raw.player_raw))
    return path, C.player_checks(raw.player_raw)


def _stage_team(store: TableSet, raw: RawTables):
    path = store.stage("team", C.curate_team(raw.team_wide))
    return path, C.team_checks(raw.team_wide)


def _stage_game(store: TableSet, raw: RawTables):
    path = store.stage("game", C.curate_game(raw.game_raw))
    staged = store.read_paths("game", [path])
    checks = C.game_checks(raw.game_raw)
    checks["game primary key"] = key_violations(staged, ["game_id"])
    return path, checks


def _stage_plays(store: TableSet, raw: RawTables, player_ids: DataFrame, game_ids: DataFrame,
                 team_ids: DataFrame):
    # Equal lines have the same player, so repeats are in the same part.
    doubtful, known = split_by_doubt(raw.plays_raw.select(*C.PLAY_COLUMNS), player_ids, "player_id")
    path = store.stage("plays", C.distinct_lines(known).unionByName(
        C.curate_plays(doubtful, player_ids)))
    staged = store.read_paths("plays", [path])
    return path, C.plays_checks(staged, raw.plays_raw, game_ids, team_ids)


def _publish(store: TableSet, staged: dict[str, str], checks: dict,
             note: str) -> DataFrame:
    require(checks)
    store.commit({name: [path] for name, path in staged.items()}, note=note)
    return store.sizes().where(F.col("table_name").isin(list(staged)))


def load_team(store: TableSet, raw: RawTables) -> DataFrame:
    """Load the team table; a repeated or NULL team id or an over-long text
    rejects the whole load."""
    path, checks = _stage_team(store, raw)
    _publish(store, {"team": path}, checks, "load team")
    return store.read("team")


def load_player(store: TableSet, raw: RawTables) -> DataFrame:
    """Load each player's latest-season row."""
    path, checks = _stage_player(store, raw)
    _publish(store, {"player": path}, checks, "load player")
    return store.read("player")


def load_game(store: TableSet, raw: RawTables) -> DataFrame:
    """Load games with parsed dates and text seasons, repeats merged."""
    path, checks = _stage_game(store, raw)
    _publish(store, {"game": path}, checks, "load game")
    return store.read("game")


def load_plays(store: TableSet, raw: RawTables) -> DataFrame:
    """Load player lines of known players, exact repeats merged; the key and
    the game and team references must hold."""
    path, checks = _stage_plays(store, raw, raw.player_raw, raw.game_raw, raw.team_wide)
    _publish(store, {"plays": path}, checks, "load plays")
    return store.read("plays")


def load_all_curated(store: TableSet, raw: RawTables) -> DataFrame:
    """Load player, team, game and plays as one unit and report their sizes.

    Lines are checked against the game and team tables of this same run.
    Either all four tables are published together or none changes.
    """
    # Player, team and game are independent writes: run them side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = {"player": pool.submit(_stage_player, store, raw),
                   "team": pool.submit(_stage_team, store, raw),
                   "game": pool.submit(_stage_game, store, raw)}
        results = {name: f.result() for name, f in futures.items()}
    staged = {name: path for name, (path, _) in results.items()}
    checks = {}
    for _, found in results.values():
        checks.update(found)
    # The staged player table has one row per id and a known size, so Spark can see
    # beforehand whether lines need a shuffle to find theirs.
    path, found = _stage_plays(store, raw, store.read_paths("player", [staged["player"]]),
                               store.read_paths("game", [staged["game"]]),
                               store.read_paths("team", [staged["team"]]))
    staged["plays"] = path
    checks.update(found)
    return _publish(store, {name: staged[name] for name in LOAD_ORDER}, checks,
                    "load all")


@dataclass(frozen=True)
class ExtractRows:
    """Typed rows of extract files, in place of the raw tables."""
    team_wide: DataFrame
    player_raw: DataFrame
    game_raw: DataFrame
    plays_raw: DataFrame


def load_from_extracts(store: TableSet, lines: DataFrame, staging: str) -> DataFrame:
    """Load the four curated tables from lines of delimited extract files.

    ``lines`` has ``file_name, line_no, line``; names start with the kind of file.
    Every line is parsed once into ``staging``, a folder that must not exist yet;
    bad lines are also listed in ``staging/rejected_lines`` with file, number and
    reason.  The good ones load as raw tables do: all four tables or none.

    Returns what became of the lines, one row per table: ``data_lines`` without
    headers, ``bad_lines``, ``dropped_lines`` (good, but of an unknown player) and
    ``rows`` published.
    """
    spark = lines.sparkSession
    bad = F.col("reason").isNotNull()
    parsed = {}
    for kind, layout in LAYOUTS.items():
        (check_lines(lines, layout).withColumn("line", F.when(bad, F.col("line")))
         .write.mode("errorifexists").parquet(f"{staging}/{kind}"))
        parsed[kind] = spark.read.parquet(f"{staging}/{kind}")
    reduce(DataFrame.unionByName, [rows.where(bad).select("file_name", "line_no", "line", "reason")
                                   for rows in parsed.values()]
           ).write.mode("errorifexists").parquet(f"{staging}/rejected_lines")

    good = {kind: rows.where(~bad) for kind, rows in parsed.items()}
    load_all_curated(store, ExtractRows(good["team"], good["player"], good["game"], good["plays"]))
    unknown = (good["plays"].groupBy("player_id").agg(F.count(F.lit(1)).alias("n"))
               .join(store.read("player"), "player_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("dropped_lines"))
               .withColumn("table_name", F.lit("plays")))
    counts = reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("data_lines"), F.count("reason").alias("bad_lines"))
        .withColumn("table_name", F.lit(kind)) for kind, rows in parsed.items()])
    return (counts.join(unknown, "table_name", "left").join(store.sizes(), "table_name")
            .select("table_name", "data_lines", "bad_lines",
                    F.coalesce("dropped_lines", F.lit(0)).cast("bigint").alias("dropped_lines"),
                    "rows"))


def curated_tables(store: TableSet) -> C.Curated:
    """The published curated tables, for reports."""
    return C.Curated(**{name: store.read(name) for name in LOAD_ORDER})


# Reference SQL (DuckDB dialect) for each loaded table; each follows the
# curated-table CTEs, which state the load rules.
LOAD_TEAM_SQL = "SELECT * FROM team"
LOAD_PLAYER_SQL = "SELECT * FROM player"
LOAD_GAME_SQL = "SELECT * FROM game"
LOAD_PLAYS_SQL = "SELECT * FROM plays"
