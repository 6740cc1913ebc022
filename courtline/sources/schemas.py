"""Explicit schemas of the raw inputs, in their source spelling."""

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TEAM_ALIASES = _struct(("alias", S), ("code", S), ("kind", S))

API_GAMELOGS = _struct(
    ("GAME_ID", S), ("league_id", L), ("Team", S), ("TEAM_ABBREVIATION", S), ("GAME_DATE", S),
    ("MATCHUP", S), ("WL", S), ("PTS", D), ("FG_PCT", D), ("FG3_PCT", D), ("FT_PCT", D),
    ("REB", D), ("AST", D), ("STL", D), ("BLK", D), ("TOV", D), ("PLUS_MINUS", D), ("fetched_at", TS),
)

ARCHIVE_GAMELOGS = _struct(
    ("ingest_seq", L), ("league_id", L), ("Season", I), ("Team", S), ("Date", S), ("HomeAway", S),
    ("Opp", S), ("Tm", S), ("Opp_1", S), ("FGPct", S), ("FG3Pct", S), ("FTPct", S), ("TRB", S),
    ("AST", S), ("STL", S), ("BLK", S), ("TOV", S),
)

PLAYERS = _struct(
    ("PLAYER_ID", L), ("league_id", L), ("PLAYER_NAME", S), ("TEAM_ABBREVIATION", S), ("GP", I),
    ("MIN", D), ("PTS", D), ("REB", D), ("AST", D), ("STL", D), ("BLK", D), ("TOV", D),
)

INJURY_PAYLOADS = _struct(("payload_id", L), ("league_id", L), ("fetched_at", TS), ("body", S))

SCHEDULE_FEED = _struct(
    ("feed_row_id", L), ("league_id", L), ("gameDate", S), ("homeTeam_teamCity", S),
    ("homeTeam_teamName", S), ("awayTeam_teamCity", S), ("awayTeam_teamName", S),
)

GAMELOG_PAGES = _struct(("page_id", L), ("league_id", L), ("team", S), ("season", I), ("html", S))

SCHEDULE_PAGES = _struct(("page_id", L), ("league_id", L), ("month", S), ("html", S))
STORED_SCHEDULE = _struct(("fixture_id", L), ("league_id", L), ("game_date", T.DateType()), ("home", S), ("away", S))

RAW_TABLES = {
    "team_aliases": TEAM_ALIASES,
    "api_gamelogs": API_GAMELOGS,
    "archive_gamelogs": ARCHIVE_GAMELOGS,
    "players": PLAYERS,
    "injury_payloads": INJURY_PAYLOADS,
    "schedule_feed": SCHEDULE_FEED,
    "gamelog_pages": GAMELOG_PAGES,
    "schedule_pages": SCHEDULE_PAGES,
    "stored_schedule": STORED_SCHEDULE,
}

# Injury feed document: {"timestamp", "injuries": [{"displayName", "injuries": [entry, ...]}]}.
_TEAM = _struct(("abbreviation", S), ("displayName", S))
_ATHLETE = T.StructType([T.StructField("displayName", S), T.StructField("team", _TEAM)])
_ENTRY = T.StructType([
    T.StructField("status", S),
    T.StructField("shortComment", S),
    T.StructField("athlete", _ATHLETE),
    T.StructField("details", _struct(("type", S), ("detail", S))),
    T.StructField("type", _struct(("abbreviation", S))),
])
_BLOCK = T.StructType([T.StructField("displayName", S), T.StructField("injuries", T.ArrayType(_ENTRY))])
INJURY_DOCUMENT = T.StructType([T.StructField("timestamp", S), T.StructField("injuries", T.ArrayType(_BLOCK))])
