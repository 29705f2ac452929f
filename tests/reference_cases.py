"""Pairs of (job, reference SQL) compared row for row on the test tables."""

from __future__ import annotations

from hoopframe import jobs
from hoopframe.plans import quality

ON_RAW = {
    "game_key_conflicts": (jobs.game_key_conflicts, quality.GAME_KEY_CONFLICTS_SQL),
    "plays_key_conflicts": (jobs.plays_key_conflicts, quality.PLAYS_KEY_CONFLICTS_SQL),
    "line_reference_gaps": (jobs.line_reference_gaps, quality.LINE_REFERENCE_GAPS_SQL),
    "games_with_unknown_teams": (jobs.games_with_unknown_teams,
                                 quality.GAMES_WITH_UNKNOWN_TEAMS_SQL),
    "long_text_values": (jobs.long_text_values, quality.LONG_TEXT_VALUES_SQL),
    "parse_game_dates": (jobs.parse_game_dates, quality.PARSE_GAME_DATES_SQL),
    "raw_repeat_counts": (jobs.raw_repeat_counts, quality.RAW_REPEAT_COUNTS_SQL),
}
ON_RAW["foreign_key_orphans"] = (jobs.foreign_key_orphans, quality.FOREIGN_KEY_ORPHANS_SQL)
