"""Explicit schemas for every table, grouped by layer. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


UPLOADS = schema(filename=TEXT, content=TEXT, arrived_at=TIMESTAMP)

# The raw layer stores each document unmodified. Its small `info` section is also stored parsed,
# so queries that do not need deliveries read a fiftieth of the bytes.
RAW_DATA = schema(filename=TEXT, content=TEXT, arrived_at=TIMESTAMP, info=VariantType())

FEED_RECEIPTS = schema(
    batch_no=LONG,
    filename=TEXT,
    arrived_at=TIMESTAMP,
    n_bytes=LONG,
    readable=BooleanType(),
)

DEFAULT_POWERPLAYS = schema(match_type=TEXT, start_over=INT, end_over=INT)

STG_TEAMS = schema(team_name=TEXT, team_type=TEXT)

STG_PLAYERS = schema(player_name=TEXT, team_name=TEXT)

STG_MATCH_INFO = schema(
    filename=TEXT,
    match_type=TEXT,
    gender=TEXT,
    season=TEXT,
    city=TEXT,
    venue=TEXT,
    match_date=DATE,
    team1=TEXT,
    team2=TEXT,
    toss_winner=TEXT,
    toss_decision=TEXT,
    match_winner=TEXT,
    margin=TEXT,
    event_name=TEXT,
    event_type=TEXT,
    pom=TEXT,
)

# Per-delivery columns shared by the staging and warehouse layers.
BALL_DETAILS = {
    "batter": TEXT,
    "bowler": TEXT,
    "non_striker": TEXT,
    "runs_batter": INT,
    "extra_type": TEXT,
    "runs_extras": INT,
    "runs_total": INT,
    "dismissal_kind": TEXT,
    "out_player": TEXT,
}

STG_MATCH_INNINGS = schema(
    filename=TEXT,
    inning_id=INT,
    over_no=INT,
    batting_team=TEXT,
    ball_in_over=INT,
    **BALL_DETAILS,
    powerplays_start_over=DOUBLE,
    powerplays_end_over=DOUBLE,
    is_powerplay=INT,
)

DW_TEAMS = schema(team_id=LONG, team_name=TEXT, team_type=TEXT)

DW_PLAYERS = schema(player_id=LONG, player_name=TEXT, teams=ArrayType(LONG))

DW_MATCH_INFO = schema(
    match_id=LONG,
    match_type=TEXT,
    gender=TEXT,
    season=TEXT,
    city=TEXT,
    venue=TEXT,
    match_date=DATE,
    team1_id=LONG,
    team2_id=LONG,
    toss_winner_id=LONG,
    toss_decision=TEXT,
    match_winner_id=LONG,
    margin=TEXT,
    event_name=TEXT,
    event_type=TEXT,
    pom_id=LONG,
    filename=TEXT,
)

DW_MATCH_INNINGS = schema(
    match_id=LONG,
    inning_id=INT,
    over_no=INT,
    batting_team_id=LONG,
    ball_in_over=INT,
    **BALL_DETAILS,
    is_powerplay=INT,
)

REMOVED_DELIVERIES = StructType([*DW_MATCH_INNINGS, *schema(removed_copies=LONG)])

SEASON_SKETCHES = schema(
    format=TEXT,
    season=TEXT,
    deliveries=LONG,
    players=BinaryType(),
    pairings=BinaryType(),
)

TABLES = {
    "landing_files": UPLOADS,
    "quarantined_files": UPLOADS,
    "raw_data": RAW_DATA,
    "resent_files": RAW_DATA,
    "default_powerplays": DEFAULT_POWERPLAYS,
    "stg_raw_data": RAW_DATA,
    "stg_teams": STG_TEAMS,
    "stg_players": STG_PLAYERS,
    "stg_match_info": STG_MATCH_INFO,
    "stg_match_innings": STG_MATCH_INNINGS,
    "dw_teams": DW_TEAMS,
    "dw_players": DW_PLAYERS,
    "dw_match_info": DW_MATCH_INFO,
    "dw_match_innings": DW_MATCH_INNINGS,
    "removed_deliveries": REMOVED_DELIVERIES,
    "season_sketches": SEASON_SKETCHES,
    "live_player_totals": schema(
        player_name=TEXT,
        runs=LONG,
        balls_faced=LONG,
        sixes=LONG,
        legal_balls=LONG,
        wickets=LONG,
    ),
    "live_scoreboard": schema(
        filename=TEXT,
        inning_id=INT,
        score=LONG,
        wickets=LONG,
        legal_balls=LONG,
        last_over=INT,
        last_ball=INT,
    ),
    "live_file_runs": schema(filename=TEXT, player_name=TEXT, total_runs=LONG),
    "live_file_events": schema(filename=TEXT, event_name=TEXT),
    "live_event_runs": schema(event_name=TEXT, player_name=TEXT, total_runs=LONG),
    "live_event_leaders": schema(
        event_name=TEXT, player_name=TEXT, total_runs=LONG, run_rank=INT
    ),
    "live_ingest_monitor": schema(
        hour_start=TIMESTAMP,
        uploads=LONG,
        n_bytes=LONG,
        skipped=LONG,
        unreadable=LONG,
        documents=LONG,
        late_matches=LONG,
    ),
}

# An upsert replaces all rows that share a key: one row, all deliveries of a match, or an event's
# leaders. Merged files are sorted by these columns.
UPSERT_KEYS = {
    "raw_data": ("filename",),
    "dw_teams": ("team_id",),
    "dw_players": ("player_id",),
    "dw_match_info": ("match_id",),
    "dw_match_innings": ("match_id",),
    "live_player_totals": ("player_name",),
    "live_scoreboard": ("filename", "inning_id"),
    "live_file_runs": ("filename",),
    "live_file_events": ("filename",),
    "live_event_runs": ("event_name", "player_name"),
    "live_event_leaders": ("event_name",),
    "live_ingest_monitor": ("hour_start",),
}

RAW_TABLES = ("raw_data", "quarantined_files", "default_powerplays")
STAGING_TABLES = ("stg_teams", "stg_players", "stg_match_info", "stg_match_innings")
WAREHOUSE_TABLES = ("dw_teams", "dw_players", "dw_match_info", "dw_match_innings")

# Column groups of the warehouse tables.
INNINGS_KEY = ("match_id", "inning_id")
BATTING_SIDE_KEY = ("match_id", "batting_team_id")
POSITION_COLUMNS = ("over_no", "ball_in_over")
BALL_KEY = (*INNINGS_KEY, *POSITION_COLUMNS)
TEAM_FOREIGN_KEYS = ("team1_id", "team2_id", "toss_winner_id", "match_winner_id")
