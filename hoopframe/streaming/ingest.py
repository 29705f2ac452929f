"""Streams that maintain curated tables: player lines, game results and
line corrections.

Each micro-batch is classified against the table as published so far;
accepted rows are appended and rejected rows are appended to a quarantine
table, all in one commit.  Corrections rewrite the files that hold their lines.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.functions import parse_dmy
from hoopframe.operators.integrity import over_limit
from hoopframe.operators.rows import split_by_possible_match
from hoopframe.plans.curated import (
    GAME_COLUMNS,
    PLAY_COLUMNS,
    game_row_columns,
    play_row_columns,
)
from hoopframe.plans.incremental import (
    LINE_KEY,
    STATS,
    apply_corrections,
    latest_corrections,
    null_safe_on,
)
from hoopframe.schemas import GAME, PLAYS, PLAYS_CORRECTIONS
from hoopframe.sources.tableset import TableSet
from hoopframe.streaming.feeds import once_per_batch, run_to_end

REJECTED_LINE = T.StructType(PLAYS.fields + [
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType())])
REJECTED_GAME = T.StructType(GAME.fields + [T.StructField("reason", T.StringType())])

INGEST_SCHEMAS = {"plays": PLAYS, "plays_rejected": REJECTED_LINE}
GAME_SCHEMAS = {"game": GAME, "game_rejected": REJECTED_GAME}
UPSERT_SCHEMAS = {"plays": PLAYS, "corrections": PLAYS_CORRECTIONS,
                  "corrections_rejected": PLAYS_CORRECTIONS}


def _append(store: TableSet, name: str, df: DataFrame) -> list[str]:
    current = store.manifest().get(name, ([], 0))[0]
    return current + [store.stage(name, df)]


def _published_near(store: TableSet, name: str, batch: DataFrame) -> DataFrame:
    """Published rows of the batch's range of games.  Files are sorted by game, so
    the scan skips the rest."""
    low, high = batch.agg(F.min("game_id"), F.max("game_id")).first()
    return store.read(name).where(F.col("game_id").between(F.lit(low), F.lit(high)))


def _first_arrival(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows that are the earliest arrival of their key in the batch."""
    w = Window.partitionBy(*key).orderBy("received_at", *[
        c for c in df.columns if c not in key and c != "received_at"])
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def ingest_lines_batch(store: TableSet, batch: DataFrame, player: DataFrame,
                       game: DataFrame, team: DataFrame) -> dict[str, list[str]]:
    """Classify one micro-batch of raw lines and stage the changes.

    Unknown players and lines equal to accepted ones are dropped (the former
    quarantined); of the rest, the first arrival of each line key is
    accepted if its key is new and its game and team exist; the others are
    quarantined with a reason, and so are lines with a text over its limit.
    """
    too_long = (batch.where(over_limit("game_city")).select(*PLAY_COLUMNS, "received_at")
                .withColumn("reason", F.lit("text too long")))
    lines = batch.where(~over_limit("game_city")).select(*play_row_columns(), "received_at")
    unknown = lines.join(player.select("player_id"), "player_id", "left_anti") \
                   .withColumn("reason", F.lit("unknown player"))
    # Dealt by line key once: repeats, published lines and other versions meet there.
    known = (lines.join(player.select("player_id"), "player_id", "left_semi")
             .repartition(*LINE_KEY).groupBy(*PLAY_COLUMNS).agg(F.min("received_at").alias("received_at")))
    others = [c for c in PLAY_COLUMNS if c not in LINE_KEY]
    # Only published lines of this batch's games can equal or clash with it.
    published = _published_near(store, "plays", lines).select(*LINE_KEY, F.struct(*others).alias("_published"))
    taken = F.col("_published").isNotNull()
    versions = Window.partitionBy(*LINE_KEY).orderBy("received_at", *others)
    fresh = (known.join(published, LINE_KEY, "left")
             .where(~(taken & F.struct(*others).eqNullSafe(F.col("_published"))))
             .withColumn("_version", F.row_number().over(versions)))
    games = game.select("game_id", F.lit(True).alias("_game")).distinct()
    teams = team.select("team_id", F.lit(True).alias("_team")).distinct()
    reasons = (F.when(F.col("_version") > 1, F.array(F.lit("line key repeated in batch")))
               .when(taken, F.array(F.lit("line key already loaded")))
               .otherwise(F.array_compact(F.array(
                   F.when(F.col("_game").isNull(), F.lit("unknown game")),
                   F.when(F.col("_team").isNull(), F.lit("unknown team"))))))
    judged = (fresh.join(games, "game_id", "left").join(teams, "team_id", "left")
              .select(*PLAY_COLUMNS, "received_at", reasons.alias("reasons")).checkpoint())
    good = judged.where(F.size("reasons") == 0)
    rejected = (judged.select(*PLAY_COLUMNS, "received_at", F.explode("reasons").alias("reason"))
                .unionByName(unknown).unionByName(too_long))
    return {"plays": _append(store, "plays", good.sortWithinPartitions("game_id")),
            "plays_rejected": _append(store, "plays_rejected", rejected)}


def stream_plays_ingest(lines: DataFrame, store: TableSet, player: DataFrame,
                        game: DataFrame, team: DataFrame, checkpoint: str) -> DataFrame:
    """Run the line stream into ``plays`` and return the published table."""
    if "plays" not in store.manifest():
        store.commit({"plays": [], "plays_rejected": []}, note="empty tables")

    def apply(batch, batch_id):
        return ingest_lines_batch(store, batch, player, game, team)

    run_to_end(lines.writeStream.foreachBatch(once_per_batch(store, "player lines", apply)),
               checkpoint)
    return store.read("plays")


def ingest_games_batch(store: TableSet, batch: DataFrame) -> dict[str, list[str]]:
    """Accept the first version of each new game id; drop rows equal to an
    accepted game; quarantine other versions as conflicts, and rows whose date
    text is no date."""
    impossible = F.col("game_date_est").isNotNull() & parse_dmy("game_date_est").isNull()
    undated = (batch.where(impossible).select(*game_row_columns())
               .withColumn("reason", F.lit("impossible date")))
    rows = batch.where(~impossible).select(*game_row_columns(), "received_at")
    distinct = _first_arrival(rows, GAME_COLUMNS)
    accepted_so_far = _published_near(store, "game", rows).join(
        rows.select("game_id").distinct(), "game_id", "left_semi")
    fresh = distinct.join(accepted_so_far,
                          null_safe_on(distinct, accepted_so_far, GAME_COLUMNS),
                          "left_anti")
    first_of_key = _first_arrival(fresh, ["game_id"])
    later_versions = fresh.join(first_of_key, null_safe_on(
        fresh, first_of_key, GAME_COLUMNS + ["received_at"]), "left_anti")
    taken = first_of_key.join(accepted_so_far.select("game_id"), "game_id", "left_semi")
    good = first_of_key.join(accepted_so_far.select("game_id"), "game_id", "left_anti")
    rejected = later_versions.unionByName(taken).drop("received_at") \
                             .withColumn("reason", F.lit("conflicting re-send")) \
                             .unionByName(undated)
    return {"game": _append(store, "game", good.drop("received_at").sortWithinPartitions("game_id")),
            "game_rejected": _append(store, "game_rejected", rejected)}


def stream_game_results(games: DataFrame, store: TableSet,
                        checkpoint: str) -> DataFrame:
    """Run the game result stream into ``game`` and return the table."""
    if "game" not in store.manifest():
        store.commit({"game": [], "game_rejected": []}, note="empty tables")

    def apply(batch, batch_id):
        return ingest_games_batch(store, batch)

    run_to_end(games.writeStream.foreachBatch(once_per_batch(store, "game results", apply)),
               checkpoint)
    return store.read("game")


def upsert_corrections_batch(store: TableSet, batch: DataFrame) -> dict[str, list[str]]:
    """Apply one micro-batch of corrections to ``plays``.

    ``corrections`` logs what was applied.  A line takes the latest of its
    corrections in the batch and the log (by received_at, ties to the larger
    correction_id), so one that arrives out of order cannot undo a later one.
    Only files that hold a corrected line are written anew; the driver sees their
    names.  Corrections without a line go to the quarantine.
    """
    lines = _published_near(store, "plays", batch).select(
        *LINE_KEY, F.col("_metadata.file_name").alias("file"))
    near, _ = split_by_possible_match(lines, batch, LINE_KEY)
    found = near.join(batch.select(*LINE_KEY).distinct(), LINE_KEY).checkpoint()
    matched = batch.join(found, LINE_KEY, "left_semi")
    changes = {"corrections_rejected": _append(
        store, "corrections_rejected", batch.join(found, LINE_KEY, "left_anti"))}
    touched = {row.file for row in found.select("file").distinct().collect()}
    if not touched:
        return changes
    applied = store.read("corrections").join(found, LINE_KEY, "left_semi")
    files = {True: [], False: []}
    for path in map(unquote, store.files("plays")):
        files[path.rsplit("/", 1)[-1] in touched].append(path)
    corrected, _ = apply_corrections(store.read_paths("plays", files[True]),
                                     applied.unionByName(matched))
    # Lines without a correction keep their order by game.
    new = store.stage("plays", corrected)
    return changes | {"plays": files[False] + [new],
                      "corrections": _append(store, "corrections", matched)}


def compact_corrections(store: TableSet) -> DataFrame:
    """Write ``plays`` into one folder sorted by game, and shorten the log to the
    correction that each line took last; return the lines, which stay the same."""
    lines = store.read("plays")
    latest = latest_corrections(store.read("corrections")).select(
        "correction_id", *LINE_KEY, *STATS, "received_at")
    store.commit({"plays": [store.stage("plays", lines.repartitionByRange("game_id")
                                        .sortWithinPartitions("game_id"))],
                  "corrections": [store.stage("corrections", latest)]}, note="compaction")
    return store.read("plays")


def stream_corrections_upsert(corrections: DataFrame, store: TableSet,
                              checkpoint: str) -> DataFrame:
    """Run the correction stream against ``plays`` (already published in
    ``store``) and return the corrected table."""
    if "corrections" not in store.manifest():
        store.commit({"corrections": [], "corrections_rejected": []}, note="empty log")

    def apply(batch, batch_id):
        return upsert_corrections_batch(store, batch)

    run_to_end(corrections.writeStream.foreachBatch(once_per_batch(store, "corrections", apply)),
               checkpoint)
    return store.read("plays")
