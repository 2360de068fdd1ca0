"""Build rows for the players table by enriching roster entries with biographies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtbook.functions import text
from courtbook.functions.expressions import with_exprs, named_exprs
from courtbook.ingest.documents import ENTRY_FIELDS, ROSTERS, landed_documents
from courtbook.ingest.flatten import explode_players
from courtbook.operators import cleaning
from courtbook.operators.joins import skew_join
from courtbook.schemas import PLAYERS
from courtbook.sources.tables import DatasetLike, read_table

NAME_COLUMNS = ("first_name", "last_name")
DRAFT_COLUMNS = ("draft_year", "draft_round", "draft_number")
# Maps player columns to the roster fields used when there is no biography.
_FALLBACK_COLUMNS = {
    "first_name": "first_name",
    "last_name": "family_name",
    "position_text": "position_text",
}


def get_first_roster_entries(
    documents: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return each player's first roster entry and ``n_entries`` count, grouped by the ``per`` columns.

    Entries are ordered by run date, page game ID, team (home first), then source order.
    """
    fields = ("run_date", "page_game_id", "entry_no", "team_id", *ENTRY_FIELDS)
    struct_fields = ", ".join(name for name in fields if name not in per)
    return (
        explode_players(documents, "roster")
        .filter("person_id IS NOT NULL")
        .groupBy(*per, "person_id")
        .agg(*named_exprs(entry=f"min(struct({struct_fields}))", n_entries="count(*)"))
        .select(*per, "person_id", "entry.*", "n_entries")
    )


def parse_valid_biographies(bios: DataFrame) -> DataFrame:
    """Parse biographies into typed rows, dropping all rows with a null or duplicate ID or a malformed height.

    An unparseable date, weight or draft value becomes null and sets ``unreadable``.
    Names and positions are handled separately by `with_names_and_positions`.
    """
    duplicate_ids = bios.groupBy("person_id").count().filter("count > 1")
    unique_bios = skew_join(
        bios.filter("person_id IS NOT NULL"), duplicate_ids, "person_id", "left_anti"
    )
    valid_bios = cleaning.normalize_nulls(unique_bios).filter(
        f"height IS NULL OR NOT contains(height, '-') OR {text.inches('height')} IS NOT NULL"
    )

    def count_non_null(*columns: str) -> str:
        return " + ".join(
            f"cast({name} IS NOT NULL AS INT)" for name in (*columns, *DRAFT_COLUMNS)
        )

    parsed_df = with_exprs(
        valid_bios,
        n_given=count_non_null("birthdate", "weight"),
        birth_date=text.parse_leading_date("birthdate"),
        body_weight=text.integer("weight"),
        dleague="dleague_flag",
    )
    parsed_df = cleaning.height_to_inches(parsed_df, ["height"])
    parsed_df = cleaning.recode_sentinels(
        parsed_df, draft=DRAFT_COLUMNS, flags=["dleague"]
    )
    parsed_df = with_exprs(
        parsed_df, unreadable=f"{count_non_null('birth_date', 'body_weight')} < n_given"
    )
    return parsed_df.drop("n_given", "birthdate", "weight", "dleague_flag")


def with_names_and_positions(players: DataFrame) -> DataFrame:
    return cleaning.position_flags(
        cleaning.strip_accents(players, NAME_COLUMNS), "position_text"
    )


def player_rows(documents: DataFrame, bios: DataFrame) -> DataFrame:
    """Return one row per run date and rostered player.

    Players with a valid biography (``has_biography``) take all values from it, including nulls.
    The rest get only the names and position from their first roster entry.
    """
    roster_entries = get_first_roster_entries(documents, per=["run_date"]).selectExpr(
        "run_date",
        "person_id",
        *(f"{field} AS listed_{name}" for name, field in _FALLBACK_COLUMNS.items()),
    )
    players = with_exprs(
        roster_entries.join(parse_valid_biographies(bios), "person_id", "left"),
        **{
            name: f"if(unreadable IS NULL, listed_{name}, {name})"
            for name in _FALLBACK_COLUMNS
        },
        has_biography="unreadable IS NOT NULL",
        unreadable="unreadable IS TRUE",
    )
    return with_names_and_positions(players).select(
        "run_date", *PLAYERS.columns, "has_biography", "unreadable"
    )


def first_seen_players(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Return each player's first entry in the landed rosters, without cleaning or enrichment."""
    first_entries = get_first_roster_entries(landed_documents(spark, data, ROSTERS))
    return first_entries.withColumnRenamed("page_game_id", "game_id").drop("entry_no")


def clean_player_bios(spark: SparkSession, data: DatasetLike) -> DataFrame:
    """Clean the source biographies into typed rows, as the refresh would store them."""
    valid_bios = parse_valid_biographies(read_table(spark, data, "player_bios"))
    return with_names_and_positions(valid_bios).select(*PLAYERS.columns, "unreadable")
