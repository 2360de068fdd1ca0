"""Generate a small synthetic league in which edge cases are far more frequent than in real data.

The data is skewed: one team is in most games and one player in most lineups. Many games share a timestamp,
ids may be negative, and any non-key column may be null. Some pages are intentionally corrupted.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from courtbook.ingest.documents import COPIED_MEASURES, to_source_field_name
from courtbook.schemas import BOX_MEASURES, CHART_MEASURES, QUARTER_POINTS, TABLES
from tests import building

TEAM_IDS = [-3, 1, 2, 3, 7_300_000_000, 7_300_000_001]
PERSON_IDS = [-1, *range(1, 40), 6_000_000_000]
NAMES = [
    "Ana",
    "ANA ",
    "Anna",
    "Ána",
    "Anne",
    "Łuka",
    "luka",
    "D'Or-Ling",
    "van Søren",
    "",
    "A",
    'x,"y"\r\n\\',
    "NULL",
]
TIMESTAMPS = [
    datetime(1946, 11, 1, 19),
    datetime(2010, 2, 28, 2, 30),
    datetime(2023, 6, 30, 23, 59, 59),
    datetime(2023, 7, 1),
    datetime(2024, 2, 29, 2, 30),
    # This local time does not exist in New York because it falls in the DST gap.
    datetime(2024, 3, 10, 2, 30, 0, 250_000),
]


def generate_edge_case_league(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    games = [_random_game(rng, game_id) for game_id in rng.sample(range(-5, 400), 330)]
    tables = {
        "games": games,
        "teams": [{"team_id": team_id} for team_id in TEAM_IDS[1:]],
        "players": [_random_player(rng, person_id) for person_id in PERSON_IDS[:-3]],
        "player_bios": [
            _random_biography(rng, person_id)
            for person_id in PERSON_IDS[4:] + PERSON_IDS[:8:2]
        ],
        "team_histories": [
            _random_team_history(rng, team_id)
            for team_id in TEAM_IDS[:-1]
            for _ in range(3)
        ],
        "arenas": [_random_arena(rng, arena_id) for arena_id in (1, 1, 2, 3, 3)],
        "coaches": [
            {"coach_id": coach_id, "last_name": rng.choice(NAMES)}
            for coach_id in (1, 2)
        ],
        "team_statistics": [
            row for game in games for row in _random_team_lines(rng, game)
        ],
        "player_statistics": [
            row for game in games for row in _random_player_lines(rng, game)
        ],
        "league_schedule": [
            building.make_schedule_entry(
                rng.randrange(385, 420),
                building.RUN_DATE - timedelta(rng.randrange(-2, 7)),
            )
            for _ in range(70)
        ],
    }
    del games[:8]
    for name, rows in tables.items():
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in TABLES[name].key and rng.random() < 0.04
                }
            )
    pages = [
        _random_page(rng, game_id, building.RUN_DATE - timedelta(days_ago), attempt)
        for game_id in range(390, 415)
        for days_ago in range(3)
        for attempt in range(1, 5)
        if rng.random() < (0.5 if game_id < 408 else 0.12)
    ]
    return {
        **tables,
        "game_pages": rng.sample(pages, len(pages)) + rng.sample(pages, 20),
    }


def _random_game(rng: random.Random, game_id: int) -> dict:
    game_date = rng.choice(TIMESTAMPS) + timedelta(
        days=rng.choice([0, 0, rng.randrange(25)])
    )
    team_ids = rng.sample(
        [rng.choice([1, rng.choice(TEAM_IDS)]), rng.choice(TEAM_IDS)], 2
    )
    return building.game(
        game_id,
        game_date,
        *team_ids,
        rng.choice([0, 99, 100, 101, 130]),
        rng.choice([0, 90, 100, 102]),
        game_duration=rng.choice([Decimal("48"), Decimal("53"), Decimal("47.8")]),
        attendance=rng.choice([0, -1, 500, 900, 1000, 1200]),
        arena_id=rng.randrange(1, 5),
        game_type=rng.choice(
            ["Regular Season", "Regular Season", "Playoffs", "playoffs", ""]
        ),
        tournament_round=rng.choice([None, "Final", ""]),
    )


def _random_box_score(rng: random.Random) -> dict:
    counts = [0, 0, 1, 2, 3, 5, 10, 12, 30, -4]
    return {
        name: rng.choice(counts if dtype == "int" else [0.0, 0.5, 1 / 3, 1.0])
        for name, dtype in BOX_MEASURES.items()
    }


def _random_team_lines(rng: random.Random, game: dict) -> list[dict]:
    team_ids = {
        game["home_team_id"],
        game["away_team_id"],
        *rng.sample(TEAM_IDS, rng.random() < 0.1),
    }
    return [
        {
            "team_id": team_id,
            "game_id": game["game_id"],
            "home": team_id == game["home_team_id"],
            "win": team_id == game["winner"],
            **_random_box_score(rng),
            **{
                name: rng.randrange(23, 28)
                for name in (*QUARTER_POINTS, *CHART_MEASURES)
            },
            "season_wins": rng.randrange(3),
            "season_losses": rng.choice([None, 1]),
            "coach_id": rng.choice([1, 1, 1, 2, 9]),
        }
        for team_id in sorted(team_ids)
    ]


def _random_player_lines(rng: random.Random, game: dict) -> list[dict]:
    person_ids = {
        1,
        *rng.sample(PERSON_IDS[:14], rng.randrange(9)),
        *rng.sample(PERSON_IDS[:-1], rng.choice([0] * 30 + [1, 38])),
    }
    team_ids = [game["home_team_id"]] * 8 + [game["away_team_id"]] * 3 + [99]
    rows = [
        building.line(
            person_id, game["game_id"], rng.choice(team_ids), **_random_box_score(rng)
        )
        for person_id in sorted(person_ids)
    ]
    return [*rows, building.line(PERSON_IDS[-1], game["game_id"], None)]


def _random_player(rng: random.Random, person_id: int) -> dict:
    return {
        "person_id": person_id,
        "first_name": rng.choice(NAMES),
        "last_name": rng.choice(NAMES[:6]),
        "birth_date": rng.choice([date(2000, 2, 29), date(1920, 3, 1)]),
        "height": rng.randrange(70, 85),
        "body_weight": rng.randrange(170, 260),
        **{
            flag: rng.random() < 0.4
            for flag in ("is_guard", "is_forward", "is_center", "dleague")
        },
        "draft_year": rng.choice([-1, 2020, None]),
        "draft_round": rng.choice([-1, 1]),
    }


def _random_biography(rng: random.Random, person_id: int) -> dict:
    def sample_value(default: str, *edge_cases: str) -> str:
        return (
            rng.choice([*edge_cases, "", "\t", "\u00a0 "])
            if rng.random() < 0.25
            else default
        )

    return {
        "person_id": person_id,
        "first_name": sample_value("Ána", "e\u0301" * 50, "n" * 51),
        "last_name": rng.choice(NAMES),
        "birthdate": sample_value(
            "1998-04-12T00:00:00", "1998-02-30", "1998-04-12", "unknown"
        ),
        "school": sample_value("École", "s" * 100, "s" * 101),
        "country": sample_value("Vale", " padded "),
        "height": sample_value("6-7", "6 - 10", "6-x", "79", "6-7-1", "6-", "6-7.5"),
        "weight": sample_value("215", " 215", "215 lbs", "99999999999"),
        "position_text": sample_value("Guard-Forward", "CENTER", "G"),
        **{
            name: sample_value("2", "Undrafted", "UNDRAFTED", "n/a")
            for name in ("draft_year", "draft_round", "draft_number")
        },
        "dleague_flag": sample_value("Y", "y", "N"),
    }


def _random_team_history(rng: random.Random, team_id: int) -> dict:
    return building.make_team_history(
        team_id,
        rng.choice(NAMES),
        rng.choice([1946, 2010, 2024]),
        rng.choice([2010, 2023, 2100]),
    )


def _random_arena(rng: random.Random, arena_id: int) -> dict:
    notes = [
        "a');\nINSERT INTO [dbo].[teams] VALUES (1);\n",
        "🏀, 'x', NULL",
        "",
        "NULL",
        "''",
    ]
    return {
        "arena_id": arena_id,
        "arena_name": "Hall",
        "capacity": rng.choice([0, 900, 1100]),
        "notes": rng.choice(notes),
    }


def _random_statistics(rng: random.Random, minutes: list[str]) -> dict:
    values = [0, 3, 5.0, 7.9, None]
    fields = {
        to_source_field_name(name): rng.choice(values)
        for name in COPIED_MEASURES
        if rng.random() < 0.9
    }
    return {
        **fields,
        "minutes": rng.choice(minutes),
        **({"steals": 3e9} if rng.random() < 0.04 else {}),
    }


def _random_team_side(rng: random.Random) -> dict:
    players = [
        {
            "personId": rng.choice(
                [person_id, person_id, person_id, str(person_id), "tbd"]
            ),
            "firstName": rng.choice([*NAMES, "n" * 51]),
            "familyName": rng.choice(NAMES),
            "position": rng.choice(["", "G", "Forward-Center"]),
            "statistics": _random_statistics(
                rng, ["34:30", "34", "34:", "34:5", "1:02:03", "", "PT34M30.00S"]
            ),
        }
        for person_id in rng.choices(PERSON_IDS[1:], k=rng.randrange(5))
    ]
    return building.make_team_side(
        rng.choice([*TEAM_IDS[1:], "2", 55, None]),
        rng.choice([0, 90, 100.0]),
        players,
        statistics=_random_statistics(
            rng, ["240:00", "119:00", "PT265M00.00S", "PT1H30M", "", "240", "9000:00"]
        ),
        periods=[
            {"period": rng.choice([1, 2, "2", 3, 4, 5]), "score": rng.randrange(40)}
            for _ in range(5)
        ],
        teamWins=rng.randrange(9),
    )


def _random_page(
    rng: random.Random, game_id: int, run_date: date, attempt: int
) -> dict:
    document = building.document(
        game_id if rng.random() < 0.85 else game_id + 1,
        _random_team_side(rng),
        _random_team_side(rng),
        gameEt=rng.choice(
            ["2025-03-09T02:30:00", "2025-03-12T19:00:00-05:00"] * 4
            + ["to be announced"]
        ),
        duration=rng.choice(["2:15", None]),
        attendance=rng.choice([0, 800]),
        postgameCharts={"homeTeam": {"statistics": {"benchPoints": 20}}},
        sponsors=[[{"tier": rng.choice([1, "gold", None, True])}]],
    )
    full_html = building.html(document)
    failures = [
        {"http_status": 503},
        {"http_status": None, "html": None},
        {"html": full_html[:200] + "</script>"},
    ]
    fetched_at = datetime.combine(run_date, datetime.min.time()) + timedelta(
        hours=2, seconds=150 * rng.randrange(40)
    )
    return building.page(
        game_id,
        document,
        run_date,
        attempt,
        fetched_at=fetched_at,
        **rng.choice([{}] * 4 + failures),
    )
