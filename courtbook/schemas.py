"""Schemas, keys and constraints for all tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from courtbook.functions.expressions import quoted


@dataclass(frozen=True)
class Table:
    """A table's declared schema and constraints.

    Attributes:
        columns: Spark SQL type by column name, in column order.
        key: Primary key columns; empty if duplicates are allowed.
        range_key: Integer expression used to range-partition a stored table.
        kept: Externally maintained columns that are preserved on upsert.
        text_limits: Maximum string length per column, in code points.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    range_key: str | None = None
    kept: tuple[str, ...] = ()
    text_limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def loaded_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.kept]


def columns_of_type(data_type: str, names: str) -> dict[str, str]:
    """Map each space-separated column name to the given data type."""
    return dict.fromkeys(names.split(), data_type)


BOX_MEASURES = {
    **columns_of_type("int", "assists blocks field_goals_attempted field_goals_made"),
    "field_goals_percentage": "double",
    **columns_of_type("int", "fouls_personal free_throws_attempted free_throws_made"),
    "free_throws_percentage": "double",
    **columns_of_type(
        "int",
        "num_minutes plus_minus_points points rebounds_defensive rebounds_offensive",
    ),
    **columns_of_type(
        "int", "rebounds_total steals three_pointers_attempted three_pointers_made"
    ),
    "three_pointers_percentage": "double",
    "turnovers": "int",
}
CHART_MEASURES = columns_of_type(
    "int",
    "bench_points biggest_lead biggest_scoring_run lead_changes points_fast_break "
    "points_from_turnovers points_in_the_paint points_second_chance times_tied",
)
QUARTER_POINTS = columns_of_type("int", "q1_points q2_points q3_points q4_points")

GAME_PAGES = Table(
    "game_pages",
    {
        "game_id": "bigint",
        "run_date": "date",
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
    key=("game_id", "run_date", "attempt"),
)
LEAGUE_SCHEDULE = Table(
    "league_schedule",
    {
        "game_id": "bigint",
        "game_date_time_est": "timestamp_ntz",
        **columns_of_type("bigint", "home_team_id away_team_id"),
    },
)
PLAYER_BIOS = Table(
    "player_bios",
    {
        "person_id": "bigint",
        **columns_of_type(
            "string", "first_name last_name birthdate school country height weight"
        ),
        **columns_of_type(
            "string", "position_text draft_year draft_round draft_number dleague_flag"
        ),
    },
)
TEAM_HISTORIES = Table(
    "team_histories",
    {
        "team_id": "bigint",
        **columns_of_type("string", "team_city team_name"),
        **columns_of_type("int", "year_founded year_active_till"),
    },
)
ARENAS = Table(
    "arenas",
    {
        "arena_id": "bigint",
        **columns_of_type("string", "arena_name city"),
        "capacity": "int",
        "notes": "string",
    },
)
COACHES = Table(
    "coaches",
    {
        "coach_id": "bigint",
        **columns_of_type("string", "first_name last_name"),
        "birth_date": "date",
    },
    key=("coach_id",),
)
CATALOG_COLUMNS = Table(
    "catalog_columns",
    {
        "object_id": "bigint",
        **columns_of_type("string", "schema_name object_name object_type"),
        "column_no": "int",
        **columns_of_type("string", "column_name type_name"),
        **columns_of_type("int", "max_length num_precision num_scale"),
        **columns_of_type("boolean", "is_nullable is_identity"),
    },
)

PLAYERS = Table(
    "players",
    {
        "person_id": "bigint",
        **columns_of_type("string", "first_name last_name"),
        "birth_date": "date",
        **columns_of_type("string", "school country"),
        **columns_of_type("int", "height body_weight"),
        **columns_of_type("boolean", "is_guard is_forward is_center"),
        **columns_of_type("int", "draft_year draft_round draft_number"),
        "dleague": "boolean",
    },
    key=("person_id",),
    range_key="person_id",
    text_limits={"first_name": 50, "last_name": 50, "school": 100, "country": 50},
)
TEAMS = Table("teams", {"team_id": "bigint"}, key=("team_id",), range_key="team_id")
GAMES = Table(
    "games",
    {
        "game_id": "bigint",
        "game_date": "timestamp_ntz",
        "game_duration": "decimal(6,3)",
        **columns_of_type("bigint", "home_team_id away_team_id"),
        **columns_of_type("int", "home_score away_score"),
        "winner": "bigint",
        "attendance": "int",
        "arena_id": "bigint",
        **columns_of_type("string", "game_type tournament_round"),
    },
    key=("game_id",),
    range_key="game_id",
    kept=("arena_id", "game_type", "tournament_round"),
)
TEAM_STATISTICS = Table(
    "team_statistics",
    {
        **columns_of_type("bigint", "team_id game_id"),
        **columns_of_type("boolean", "home win"),
        **BOX_MEASURES,
        **QUARTER_POINTS,
        **CHART_MEASURES,
        **columns_of_type("int", "timeouts_remaining season_wins season_losses"),
        "coach_id": "bigint",
    },
    key=("team_id", "game_id"),
    range_key="game_id",
    kept=("coach_id",),
)
PLAYER_STATISTICS = Table(
    "player_statistics",
    {**columns_of_type("bigint", "person_id game_id team_id"), **BOX_MEASURES},
    key=("person_id", "game_id"),
    range_key="game_id",
)

# Optional archive tables: season totals for games that have no box scores.
ARCHIVE_PLAYERS = Table("archive_players", PLAYERS.columns, PLAYERS.key)
ARCHIVE_SEASONS = Table(
    "archive_seasons",
    {
        "person_id": "bigint",
        **columns_of_type("int", "season stint"),
        "team_id": "bigint",
        **columns_of_type("int", "n_games num_minutes points rebounds_total assists"),
    },
    key=("person_id", "season", "stint"),
)

# Tables maintained by a refresh, in commit order: each comes after the tables it references.
STORED_TABLES = (PLAYERS, TEAMS, GAMES, TEAM_STATISTICS, PLAYER_STATISTICS)
DELIVERED_TABLES = (PLAYER_BIOS, TEAM_HISTORIES, LEAGUE_SCHEDULE, ARENAS, COACHES)
BASE_TABLES = (*STORED_TABLES, *DELIVERED_TABLES)
TABLES = {
    table.name: table
    for table in (
        *BASE_TABLES,
        GAME_PAGES,
        CATALOG_COLUMNS,
        ARCHIVE_PLAYERS,
        ARCHIVE_SEASONS,
    )
}

# For each parent table, the (table, column) pairs that reference its first column.
FOREIGN_KEYS = {
    "teams": (
        ("games", "home_team_id"),
        ("games", "away_team_id"),
        ("games", "winner"),
        ("team_histories", "team_id"),
        ("team_statistics", "team_id"),
        ("player_statistics", "team_id"),
    ),
    "games": (("team_statistics", "game_id"), ("player_statistics", "game_id")),
    "players": (("player_statistics", "person_id"),),
    "arenas": (("games", "arena_id"),),
    "coaches": (("team_statistics", "coach_id"),),
}
