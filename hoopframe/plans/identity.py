"""Which player ids and name spellings denote the same person.

An id is never given to someone else, but a player who was entered anew has a second one.
The questions are which of an id's spellings are variants of its current name (case,
accents, blanks) and which are earlier names, which ids carry on where another one ended,
and which ids merely share a name.  Namesake ids that played in the same game are certainly
different people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.operators.graph import connected_components
from hoopframe.plans.curated import curate_player

# Accented letters and the plain letters they fold to, position by position.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿŞşŠšŽžĞğİıŁłŃńŚśŹźŻżĆćČčŘřŤťÆæŒœ"
PLAIN = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOOooooooUUUUuuuuYyySsSsZzGgIiLlNnSsZzZzCcCcRrTtAaOo"


def name_key(name: Column | str) -> Column:
    """A comparison key: accents folded, lower case, blanks collapsed and
    trimmed.  A generational suffix is kept: adding " Jr." is a new name,
    and it tells a father from a son."""
    c = F.col(name) if isinstance(name, str) else name
    folded = F.lower(F.translate(c, ACCENTED, PLAIN))
    return F.trim(F.regexp_replace(folded, r"[\s\u00a0]+", " "))


def same_person(players: DataFrame, teams: DataFrame, max_gap: int = 2) -> DataFrame:
    """``player_id, person_id``: ids of one person, named by the smallest of them.

    An id carries on another one if it starts at most ``max_gap`` seasons after the other's
    last, for a team of the other's, under the same family name and a given name at most one
    letter off.  Only ids that fit this way are ever compared.  Each id takes its closest
    successor, and links only if it is that one's closest predecessor too, so ids of one
    person never overlap in time.

    ``players`` holds player_id, name_key, first_season, last_season; ``teams`` holds
    player_id, team_id.
    """
    family = F.regexp_extract("name_key", r"^\S+ (.+)$", 1)
    careers = (players.where(family != "").withColumn("family", family)
               .join(teams.select("player_id", "team_id").distinct(), "player_id"))
    ended = careers.select("team_id", "family", F.col("player_id").alias("before"),
                           F.col("name_key").alias("before_key"),
                           F.explode(F.transform(F.sequence(F.lit(1), F.lit(max_gap)),
                                                 lambda gap: F.struct(gap.alias("gap"), (
                                                     F.col("last_season") + gap).alias("first_season"))))
                           .alias("next")).select("*", "next.*").drop("next")
    off = F.levenshtein("before_key", "name_key")
    pairs = (ended.join(careers, ["team_id", "family", "first_season"]).where(off <= 1)
             .select("before", F.col("player_id").alias("after"), off.alias("off"), "gap").distinct())
    rank = ["off", "gap"]
    after = pairs.groupBy("before").agg(F.min(F.struct(*rank, "after"))["after"].alias("after"))
    before = pairs.groupBy("after").agg(F.min(F.struct(*rank, "before"))["before"].alias("before"))
    links = after.join(before, ["before", "after"])
    people = connected_components(links, "before", "after", vertex="player_id")
    return players.select("player_id").distinct().join(people, "player_id", "left").select(
        "player_id", F.coalesce("component", "player_id").alias("person_id"))


def player_identity_resolution(player_raw: DataFrame, plays_raw: DataFrame) -> DataFrame:
    """One row per (player_id, spelling) of the raw listing: the relation of
    the spelling to the player's current name, the person (the smallest of
    their ids), the ids sharing the current name's key, and whether any of those namesakes
    played in one game together."""
    spellings = (player_raw.where(F.col("player_name").isNotNull())
                 .groupBy("player_id", "player_name")
                 .agg(F.min("season").alias("first_season"),
                      F.max("season").alias("last_season"),
                      F.count(F.lit(1)).alias("listings")))
    current = curate_player(player_raw).select(
        "player_id", F.col("player_name").alias("current_name"),
        name_key("player_name").alias("person_key"))
    keyed = spellings.join(current, "player_id").withColumn(
        "name_key", name_key("player_name"))
    relation = (F.when(F.col("player_name") == F.col("current_name"), "current")
                 .when(F.col("name_key") == F.col("person_key"), "spelling variant")
                 .otherwise("former name"))
    namesakes = (current.where(F.col("person_key").isNotNull())
                 .groupBy("person_key")
                 .agg(F.array_sort(F.collect_list("player_id")).alias("namesake_ids")))
    together = (plays_raw.select("game_id", "player_id").distinct()
                .join(current.select("player_id", "person_key"), "player_id")
                .groupBy("game_id", "person_key")
                .agg(F.count(F.lit(1)).alias("_ids"))
                .where(F.col("_ids") > 1)
                .select("person_key").distinct()
                .withColumn("namesakes_met", F.lit(True)))
    seasons = player_raw.groupBy("player_id").agg(F.min("season").alias("first_season"),
                                                  F.max("season").alias("last_season"))
    people = same_person(current.select("player_id", F.col("person_key").alias("name_key"))
                         .join(seasons, "player_id"), plays_raw)
    return (keyed.withColumn("relation", relation).join(people, "player_id")
            .join(namesakes, "person_key", "left")
            .join(together, "person_key", "left")
            .select("player_id", "player_name", "relation", "name_key",
                    "person_id", "current_name",
                    "first_season", "last_season", "listings",
                    F.size("namesake_ids").cast("bigint").alias("namesakes"),
                    "namesake_ids",
                    F.when(F.size("namesake_ids") > 1,
                           F.coalesce("namesakes_met", F.lit(False)))
                    .alias("namesakes_met")))
