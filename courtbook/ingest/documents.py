"""Define game document schemas and select one document per game for each nightly refresh."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions.expressions import (
    all_not_null,
    with_exprs,
    named_exprs,
    struct_of,
    string_literal,
)
from courtbook.ingest.embedded_json import ANY, NUMBER, extract_game, merge_forms
from courtbook.operators.merge import get_first_row_per_key
from courtbook.schemas import BOX_MEASURES, CHART_MEASURES, GAME_PAGES
from courtbook.sources.tables import DatasetLike, read_table
from courtbook.workspace import repartition_if_small

# Maximum fetch attempts per page in a refresh. Later attempts are not part of the refresh.
MAX_ATTEMPTS = 3
NIGHTLY_PAGE_KEY = ("game_id", "run_date")
COPIED_MEASURES = [name for name in BOX_MEASURES if name != "num_minutes"]
# Maps team_statistics columns to source fields stored directly on the team object.
TEAM_FIELDS = {
    "timeouts_remaining": "timeoutsRemaining",
    "season_wins": "teamWins",
    "season_losses": "teamLosses",
}
# Maps player attribute columns to source fields on a roster entry.
ENTRY_FIELDS = {
    "first_name": "firstName",
    "family_name": "familyName",
    "position_text": "position",
}


def to_source_field_name(column: str) -> str:
    """Convert a column name to the source's camelCase: ``rebounds_total`` becomes ``reboundsTotal``."""
    return re.sub(r"_(.)", lambda match: match[1].upper(), column)


_INTEGER_ID_PATTERN = string_literal(r'\A(?:"(?=[0-9]+"\z))?(-?[0-9]+)"?\z')
_LOCAL_TIMESTAMP_PATTERN = string_literal(
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?: ?[A-Za-z]+|[+-]\d\d(?::?\d\d)?)?\z"
)


def _variant_to_id(value: str) -> str:
    return f"try_cast(regexp_extract(to_json({value}), {_INTEGER_ID_PATTERN}, 1) AS BIGINT)"


def _variant_to_string(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS STRING), NULL)"


@dataclass(frozen=True)
class FieldGroup:
    """A partial document schema (``form``) and the column expressions that read from it.

    Jobs request only the field groups they need, and the parser skips the rest. Numeric values
    remain doubles until validation.
    """

    form: dict
    columns: dict[str, str]


def _both_teams_schema(team_schema: dict) -> dict:
    return {"homeTeam": team_schema, "awayTeam": team_schema}


def _numeric_fields(columns: Iterable[str]) -> dict:
    return {to_source_field_name(name): NUMBER for name in columns}


def _team_box_score_expr(team: str) -> str:
    period = struct_of(period=_variant_to_id("listed.period"), score="listed.score")
    return struct_of(
        minutes=_variant_to_string(f"game.{team}.statistics.minutes"),
        periods=f"transform(game.{team}.periods, listed -> {period})",
        **{
            name: f"game.{team}.statistics.{to_source_field_name(name)}"
            for name in COPIED_MEASURES
        },
        **{
            name: f"game.postgameCharts.{team}.statistics.{to_source_field_name(name)}"
            for name in CHART_MEASURES
        },
        **{name: f"game.{team}.{field}" for name, field in TEAM_FIELDS.items()},
    )


def _roster_entries_expr(**fields: str) -> str:
    """Build an array with one struct per roster ``entry``, in source order with the home team first."""

    def build_roster_expr(side: str) -> str:
        entry = struct_of(
            person_id=_variant_to_id("entry.personId"),
            team_id=f"{side}_team_id",
            **fields,
        )
        return (
            f"coalesce(transform(game.{side}Team.players, entry -> {entry}), array())"
        )

    return f"concat({build_roster_expr('home')}, {build_roster_expr('away')})"


_BOX_SCORE_SCHEMA = {"minutes": ANY, **_numeric_fields(COPIED_MEASURES)}

# A document is complete when all of these columns are non-null.
HEADER = FieldGroup(
    {
        "gameId": ANY,
        "gameEt": ANY,
        **_both_teams_schema({"teamId": ANY, "score": NUMBER}),
    },
    {
        "document_game_id": _variant_to_id("game.gameId"),
        "game_date": f"try_cast(regexp_extract({_variant_to_string('game.gameEt')}, {_LOCAL_TIMESTAMP_PATTERN}, 1) AS TIMESTAMP_NTZ)",
        "home_team_id": _variant_to_id("game.homeTeam.teamId"),
        "away_team_id": _variant_to_id("game.awayTeam.teamId"),
        "home_score": "game.homeTeam.score",
        "away_score": "game.awayTeam.score",
    },
)
GAME_FACTS = FieldGroup(
    {
        "duration": ANY,
        "attendance": NUMBER,
        **_both_teams_schema({"statistics": {"minutes": ANY}}),
    },
    {
        "duration": _variant_to_string("game.duration"),
        "attendance": "game.attendance",
        "home_minutes": _variant_to_string("game.homeTeam.statistics.minutes"),
        "away_minutes": _variant_to_string("game.awayTeam.statistics.minutes"),
    },
)
TEAM_BOX_SCORES = FieldGroup(
    {
        **_both_teams_schema(
            {
                "statistics": _BOX_SCORE_SCHEMA,
                "periods": [{"period": ANY, "score": NUMBER}],
                **dict.fromkeys(TEAM_FIELDS.values(), NUMBER),
            }
        ),
        "postgameCharts": _both_teams_schema(
            {"statistics": _numeric_fields(CHART_MEASURES)}
        ),
    },
    {
        "home": _team_box_score_expr("homeTeam"),
        "away": _team_box_score_expr("awayTeam"),
    },
)
ROSTERS = FieldGroup(
    _both_teams_schema(
        {"players": [{"personId": ANY, **dict.fromkeys(ENTRY_FIELDS.values(), ANY)}]}
    ),
    {
        "roster": _roster_entries_expr(
            **{
                name: _variant_to_string(f"entry.{field}")
                for name, field in ENTRY_FIELDS.items()
            }
        )
    },
)
PLAYER_BOX_SCORES = FieldGroup(
    _both_teams_schema(
        {"players": [{"personId": ANY, "statistics": _BOX_SCORE_SCHEMA}]}
    ),
    {
        "lines": _roster_entries_expr(
            minutes=_variant_to_string("entry.statistics.minutes"),
            **{
                name: f"entry.statistics.{to_source_field_name(name)}"
                for name in COPIED_MEASURES
            },
        )
    },
)
ROSTER_SIZES = FieldGroup(
    _both_teams_schema({"players": [{}]}),
    {
        f"{side}_entries": f"coalesce(array_size(game.{side}Team.players), 0)"
        for side in ("home", "away")
    },
)


def parse_pages(pages: DataFrame, *field_groups: FieldGroup) -> DataFrame:
    """Parse every page, adding ``outcome``, ``is_complete``, and the header and field group columns."""
    games = extract_game(
        repartition_if_small(pages),
        reduce(merge_forms, (group.form for group in field_groups), HEADER.form),
    )
    columns = {
        name: sql for group in field_groups for name, sql in group.columns.items()
    }
    documents = with_exprs(
        with_exprs(games, **HEADER.columns),
        is_complete=all_not_null(HEADER.columns),
        **columns,
    )
    return documents.drop("script", "game")


def parse_documents(pages: DataFrame, *field_groups: FieldGroup) -> DataFrame:
    """Parse pages within the attempt limit and keep those that contain a game document."""
    parsed_df = parse_pages(pages.filter(f"attempt <= {MAX_ATTEMPTS}"), *field_groups)
    return parsed_df.filter("outcome = 'ok'").drop("outcome", "http_status")


def keep_earliest_attempts(documents: DataFrame) -> DataFrame:
    """Deduplicate by game and run date, keeping the earliest attempt even if it is incomplete."""
    return get_first_row_per_key(documents, NIGHTLY_PAGE_KEY, "attempt")


def parse_first_documents(pages: DataFrame, *field_groups: FieldGroup) -> DataFrame:
    """Parse pages and return the earliest document per game and run date, as used by the refresh."""
    return keep_earliest_attempts(parse_documents(pages, *field_groups))


def landed_documents(
    spark: SparkSession, data: DatasetLike, *field_groups: FieldGroup
) -> DataFrame:
    """Read the earliest document per game and run date, then drop incomplete documents."""
    return parse_first_documents(
        read_table(spark, data, "game_pages"), *field_groups
    ).filter("is_complete")


def page_outcomes(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Report the parse outcome of each fetch, with a summary of its game document if present."""
    pages = parse_pages(read_table(spark, data, "game_pages"), ROSTER_SIZES)
    entry_count_expr = (
        "if(outcome = 'ok', home_entries + away_entries, NULL) AS roster_entries"
    )
    return pages.selectExpr(
        *GAME_PAGES.key, "outcome", "document_game_id", "game_date", entry_count_expr
    ).distinct()


def first_successful_fetch(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return the fetch used by the refresh for each game and run date, with its reported score."""
    return parse_first_documents(read_table(spark, data, "game_pages")).select(
        *GAME_PAGES.key,
        "fetched_at",
        "is_complete",
        *named_exprs(
            home_score="try_cast(home_score AS INT)",
            away_score="try_cast(away_score AS INT)",
        ),
    )
