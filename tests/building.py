"""Builders for small test tables, documents and pages. All data is synthetic."""

import json
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtbook.schemas import BASE_TABLES, TABLES

RUN_DATE = date(2025, 3, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,3)": pa.decimal128(6, 3),
}
_DATABASE_TYPES = {
    "double": "float",
    "boolean": "bit",
    "string": "nvarchar",
    "timestamp_ntz": "datetime",
    "decimal(6,3)": "decimal",
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    columns = TABLES[table_name].columns
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        ),
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every table, empty unless rows are given, and a catalog that lists the base tables."""
    folder.mkdir(parents=True, exist_ok=True)
    rows_by_table.setdefault("catalog_columns", make_catalog())
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_landing_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Add one Parquet file to a landing folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )
    return str(folder)


def make_catalog() -> list[dict]:
    return [
        make_catalog_column(
            object_id,
            table.name,
            column_no,
            name,
            _DATABASE_TYPES.get(data_type, data_type),
        )
        for object_id, table in enumerate(BASE_TABLES)
        for column_no, (name, data_type) in enumerate(table.columns.items(), start=1)
    ]


def make_catalog_column(
    object_id: int,
    table_name: str,
    column_no: int,
    name: str,
    data_type: str,
    **overrides,
) -> dict:
    return {
        "object_id": object_id,
        "schema_name": "dbo",
        "object_name": table_name,
        "object_type": "U",
        "column_no": column_no,
        "column_name": name,
        "type_name": data_type,
        "max_length": -1,
        "num_precision": 6,
        "num_scale": 3,
        "is_nullable": True,
        "is_identity": False,
        **overrides,
    }


def entry(person_id, **statistics) -> dict:
    return {
        "personId": person_id,
        "firstName": "Zoë",
        "familyName": f"Player{person_id}",
        "position": "Guard",
        "statistics": {"minutes": "30:00", "points": 10, **statistics},
    }


def make_team_side(team_id, score, players=(), **overrides) -> dict:
    statistics = {"minutes": "240:00", "points": score}
    return {
        "teamId": team_id,
        "score": score,
        "statistics": statistics,
        "players": list(players),
        **overrides,
    }


def document(
    game_id: int, home: dict | None = None, away: dict | None = None, **overrides
) -> dict:
    return {
        "gameId": f"00{game_id}",
        "gameEt": "2025-03-14T19:30:00Z",
        "attendance": 1000,
        "homeTeam": home or make_team_side(1, 100, [entry(11)]),
        "awayTeam": away or make_team_side(2, 90, [entry(21)]),
        **overrides,
    }


def script(game) -> str:
    return json.dumps({"props": {"pageProps": {"game": game}}})


def html(game) -> str:
    return f'<html><body><script type="application/json">{script(game)}</script></body></html>'


def page(
    game_id: int,
    game: dict | None = None,
    night: date = RUN_DATE,
    attempt: int = 1,
    **overrides,
) -> dict:
    return {
        "game_id": game_id,
        "run_date": night,
        "attempt": attempt,
        "fetched_at": datetime.combine(night, time(3)) + timedelta(minutes=attempt),
        "http_status": 200,
        "html": html(document(game_id) if game is None else game),
        **overrides,
    }


def make_schedule_entry(
    game_id: int | None, game_date: date = RUN_DATE - timedelta(days=1)
) -> dict:
    return {
        "game_id": game_id,
        "game_date_time_est": datetime.combine(game_date, time(19, 30)),
    }


def game(
    game_id: int,
    played_at: datetime | None,
    home=1,
    away=2,
    home_score=100,
    away_score=90,
    **overrides,
) -> dict:
    return {
        "game_id": game_id,
        "game_date": played_at,
        "home_team_id": home,
        "away_team_id": away,
        "home_score": home_score,
        "away_score": away_score,
        "winner": home if home_score > away_score else away,
        "game_type": "Regular Season",
        **overrides,
    }


def make_team_history(
    team_id: int, name: str = "Owls", first: int | None = 1900, last: int | None = 2100
) -> dict:
    return {
        "team_id": team_id,
        "team_city": "Vale",
        "team_name": name,
        "year_founded": first,
        "year_active_till": last,
    }


def line(person_id: int, game_id: int, team_id: int | None = 1, **measures) -> dict:
    return {
        "person_id": person_id,
        "game_id": game_id,
        "team_id": team_id,
        "num_minutes": 20,
        "points": 5,
        **measures,
    }


def team_line(team_id: int, game_id: int, **values) -> dict:
    return {"team_id": team_id, "game_id": game_id, **values}


def day(day_of_month: int, hour: int = 0) -> datetime:
    """Return a timestamp in January 2021, which falls in the 2020 season."""
    return datetime(2021, 1, day_of_month, hour)


def make_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].ddl
    )
