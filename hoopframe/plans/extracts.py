"""Jobs over the delimited extract files and the trimmed team export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.sources.delimited import format_line, write_lines

TEAM_EXPORT_COLUMNS = ("league_id", "team_id", "nickname", "city", "arena")
TEAM_EXPORT_HEADER = ";".join(TEAM_EXPORT_COLUMNS)


def team_export_lines(team_wide: DataFrame) -> DataFrame:
    """One exported line per team: league id without zero padding, then the
    team id and three texts, joined by ';' and quoted only where needed."""
    league = F.col("league_id").cast("int")
    return team_wide.select(
        "team_id",
        format_line(league, *[F.col(c) for c in TEAM_EXPORT_COLUMNS[1:]])
        .alias("line"))


def trim_team_export(team_wide: DataFrame, path: str) -> DataFrame:
    """Write the five-column team extract to ``path`` and return its lines."""
    lines = team_export_lines(team_wide)
    write_lines(lines, "line", path, TEAM_EXPORT_HEADER)
    return lines

