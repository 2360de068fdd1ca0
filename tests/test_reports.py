"""Tests for each report, using small synthetic inputs and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

from courtbook.analytics import (
    careers,
    league,
    names,
    players,
    sketches,
    teammates,
    teams,
)
from tests.building import day, game, make_team_history, line, team_line

NEXT_SEASON = datetime(2021, 7, 1)


def results(outcomes: str, first_game_id: int = 1, **overrides) -> list[dict]:
    """Build daily home games for team 1 against team 2, one per outcome: W (win), L (loss) or T (tie)."""
    scores = {"W": 100, "L": 85, "T": 90}
    return [
        game(n, day(n), home_score=scores[outcome], **overrides)
        for n, outcome in enumerate(outcomes, first_game_id)
    ]


def make_person(
    person_id: int,
    first_name: str | None = None,
    last_name: str | None = None,
    **fields
) -> dict:
    return {
        "person_id": person_id,
        "first_name": first_name,
        "last_name": last_name,
        **fields,
    }


def test_season_standings(report):
    assert report(
        teams.season_standings,
        games=[
            *results("WLT"),
            game(4, day(4), 3, 4),
            game(5, day(5), game_type="Playoffs"),
            game(6, None),
        ],
        team_histories=[
            make_team_history(1, "Ants"),
            *(make_team_history(1, name, 2021) for name in ("Owls", "Bats", None)),
        ],
    ) == [
        (2020, 1, "Bats", 1, 1, 1, 185, 180, 0.5, 2),
        (2020, 2, None, 1, 1, 0, 180, 185, 0.5, 2),
        (2020, 3, None, 1, 0, 1, 100, 90, 1, 1),
        (2020, 4, None, 0, 1, 0, 90, 100, 0, 4),
    ]


def test_team_streaks(report):
    assert report(
        teams.team_streaks, games=[*results("WWTWLL"), game(7, NEXT_SEASON, 3, 1)]
    ) == [
        (1, 1, True, 3, day(1), day(4), False),
        (1, 5, False, 3, day(5), NEXT_SEASON, True),
        (2, 1, False, 3, day(1), day(4), False),
    ]


def test_head_to_head(report):
    games = [
        game(1, day(2)),
        game(2, day(2), 2, 1, 70, 55),
        game(3, day(1)),
        game(4, day(9), home_score=90),
    ]
    assert report(teams.head_to_head, games=games) == [
        (1, 2, 3, 2, 1, 255, 250, 15, 2, day(2), 2)
    ]


def test_team_efficiency(report):
    box_score = {
        "points": 90,
        "field_goals_made": 36,
        "field_goals_attempted": 80,
        "three_pointers_made": 8,
    }
    box_score |= {
        "free_throws_attempted": 25,
        "rebounds_offensive": 10,
        "rebounds_defensive": 30,
        "turnovers": 19,
    }
    stat_lines = [
        team_line(1, 1, **box_score),
        team_line(2, 1, **dict.fromkeys(box_score, 0)),
        team_line(1, 2, **box_score),
        team_line(2, 2),
    ]
    assert report(
        teams.team_efficiency, games=results("WW"), team_statistics=stat_lines
    ) == [
        (2020, 1, 1, 100, 90, None, 0.5, 0.19, 1, 0.3125),
        (2020, 2, 1, 0, None, 90, None, None, 0, None),
    ]


def test_franchise_era_records(report):
    eras = [
        make_team_history(1),
        make_team_history(1),
        make_team_history(1, None, 2021, 2021),
        make_team_history(1, "Bats", 2022, 2020),
        make_team_history(1, last=None),
    ]
    games = [*results("WL", game_type="Playoffs"), *results("WT", 3)]
    assert report(teams.franchise_era_records, games=games, team_histories=eras) == [
        (1, "Vale", None, 2021, 2021, 2, 1, 1, day(1), day(3)),
        (1, "Vale", "Bats", 2022, 2020, 0, 0, 0, None, None),
        (1, "Vale", "Owls", 1900, 2100, 2, 1, 1, day(1), day(3)),
    ]


def test_coach_tenures(report):
    coach_results = [(7, True), (None, True), (7, None), (8, False), (7, False)]
    assert report(
        teams.coach_tenures,
        games=results("WWTLL"),
        team_statistics=[
            team_line(1, n, coach_id=coach, win=win)
            for n, (coach, win) in enumerate(coach_results, 1)
        ],
        coaches=[{"coach_id": 7, "last_name": " Vale"}],
    ) == [
        (1, 1, 7, " Vale", day(1), day(3), 2, 1, 0),
        (1, 2, 8, None, day(4), day(4), 1, 0, 1),
        (1, 3, 7, " Vale", day(5), day(5), 1, 0, 1),
    ]


def test_playoff_series(report):
    rounds = {None: ("WL", 1), "Final": ("LWTW", 3), "Semifinal": ("LWL", 7)}
    games = [
        g
        for name, series in rounds.items()
        for g in results(*series, game_type="Playoffs", tournament_round=name)
    ]
    assert report(teams.playoff_series, games=games) == [
        (2020, None, 1, 2, 1, 1, "AB", day(1), None, None),
        (2020, "Final", 1, 2, 2, 1, "BAA", day(3), 1, True),
        (2020, "Semifinal", 1, 2, 1, 2, "BAB", day(7), 2, False),
    ]


def test_league_trends_rollup(report):
    games = [
        *results("W", game_duration=Decimal(48)),
        *results("L", 2, game_duration=Decimal("48.001")),
    ]
    overall_metrics = (3, 3, 185, 8.333333, 0.666667, 0.5)
    assert report(
        league.league_trends_rollup, games=[*games, game(3, day(3), 3, game_type=None)]
    ) == [
        ("all", None, None, None, *overall_metrics),
        ("decade", 2020, None, None, *overall_metrics),
        ("game_type", 2020, 2020, None, 1, 2, 190, 10, 1, None),
        ("game_type", 2020, 2020, "Regular Season", 2, 2, 182.5, 7.5, 0.5, 0.5),
        ("season", 2020, 2020, None, *overall_metrics),
    ]


def test_rest_day_effect(report):
    games = [game(1, day(1, 23)), game(2, day(2)), game(3, day(2), 1, 3)]
    games += [game(4, day(9), 1, 3), game(5, day(9), 2, 1, 80), game(6, NEXT_SEASON)]
    assert report(league.rest_day_effect, games=games) == [
        (1, 1, 1, 1, 1, 10),
        (4, 0, 1, 0, 0, -10),
        (4, 4, 1, 1, 1, 10),
    ]


def test_comeback_rates(report):
    quarter_points = {
        1: ((10, 15), (15, 10)),
        2: ((20, None), (18, 1)),
        3: ((20, 0), (15, 9)),
    }
    stat_lines = [
        team_line(team, game_id, win=team == 0, q1_points=q1, q2_points=q2)
        for game_id, sides in quarter_points.items()
        for team, (q1, q2) in enumerate(sides)
    ]
    assert report(
        league.comeback_rates,
        team_statistics=[*stat_lines, team_line(1, 4, win=True, q1_points=3)],
    ) == [
        (1, 2, 1, 0, 0, 0.333333),
        (1, 5, 2, 1, 0.5, 0.5),
        (2, 4, 1, 1, 1, 1),
    ]


def test_arena_attendance(report):
    games = [
        game(n, day(1), arena_id=7, attendance=attendance)
        for n, attendance in enumerate([10, 20, 30, 100, 0, None])
    ]
    games += [
        game(n, NEXT_SEASON, arena_id=n, attendance=attendance)
        for n, attendance in [(7, 60), (8, 0)]
    ]
    arenas = [
        {"arena_id": arena_id, "capacity": capacity}
        for arena_id, capacity in [(7, 100), (7, 50), (8, 0)]
    ]
    assert report(league.arena_attendance, games=games, arenas=arenas) == [
        (7, 2020, 6, 4, 40, 25, 0.4, 1, None),
        (7, 2021, 1, 1, 60, 60, 0.6, 0, 1.5),
        (8, 2021, 1, 0, None, None, None, None, None),
    ]


def test_player_season_stats(report):
    stat_lines = [
        line(
            1,
            1,
            points=20,
            field_goals_attempted=9,
            free_throws_attempted=25,
            steals=10,
            blocks=10,
        ),
        line(1, 2, 2, points=10, rebounds_total=9),
        line(1, 3, points=None),
        line(1, 4, num_minutes=0),
    ]
    assert report(
        players.player_season_stats,
        games=results("WLTW", game_type=None),
        player_statistics=stat_lines,
    ) == [(1, 2020, None, 3, 60, 30, 9, None, 15, 0.5, 1, 1)]


def test_player_career_totals(report):
    assert report(
        players.player_career_totals,
        games=[game(1, NEXT_SEASON), game(2, day(1))],
        players=[make_person(1, "Ada"), make_person(2), make_person(3)],
        player_statistics=[
            line(1, 1),
            line(1, 2, None, assists=2),
            line(2, 1, points=None),
            line(9, 1, points=50),
        ],
    ) == [
        (1, "Ada", None, 2, 2, 1, 10, 0, 2, day(1), NEXT_SEASON, 2, 1),
        (2, None, None, 1, 1, 1, 0, 0, 0, NEXT_SEASON, NEXT_SEASON, None, 2),
        (3, None, None, 0, 0, 0, 0, 0, 0, None, None, None, 2),
    ]


def test_season_leaders(report):
    """Players 10 and 11 tie for tenth place, and player 0 is one game short of the qualifying minimum."""
    points_by_player = {n: 30 - min(n, 10) for n in range(12)} | {12: 1}
    stat_lines = [
        line(person_id, n, points=points)
        for person_id, points in points_by_player.items()
        for n in range(1 + (person_id == 0), 11)
    ]
    assert report(
        players.season_leaders, games=results("W" * 10), player_statistics=stat_lines
    ) == [
        (
            2020,
            "points",
            person_id,
            None,
            10,
            points_by_player[person_id],
            min(person_id, 10),
        )
        for person_id in range(1, 12)
    ]


def test_age_curve(report):
    leap_day = date(2000, 2, 29)
    assert report(
        players.age_curve,
        games=[game(1, datetime(2021, 2, 28)), game(2, datetime(2021, 3, 1))],
        players=[
            make_person(1, birth_date=leap_day, is_guard=True, is_center=True),
            make_person(2, birth_date=leap_day),
        ],
        player_statistics=[
            *(line(n, n, rebounds_total=10, assists=0) for n in (1, 2)),
            line(1, 2),
        ],
    ) == [
        (position, age, 1, 1, 20, 9, 18, 0)
        for position, age in [("center", 20), ("guard", 20), ("unknown", 21)]
    ]


def test_draft_class_output(report):
    assert report(
        players.draft_class_output,
        players=[
            *(make_person(n, draft_year=-1, draft_round=-1) for n in range(1, 5)),
            make_person(5),
        ],
        player_statistics=[
            line(4, 1),
            line(3, 1),
            line(3, 2, points=None),
            line(2, 1, num_minutes=0),
        ],
    ) == [(None, None, 1, 0, 0, 0, 0, 5), (-1, -1, 4, 2, 3, 10, 2.5, 3)]


def test_player_rolling_form(report):
    days = [1, 1, 7, 8, *range(20, 28)]
    points = [None, 30, 30, *[0] * 8, 40]
    actual = report(
        careers.player_rolling_form,
        games=[game(n, day(day_number)) for n, day_number in enumerate(days, 1)],
        player_statistics=[
            line(1, n, points=game_points) for n, game_points in enumerate(points, 1)
        ],
    )
    assert actual[:4] + actual[-2:] == [
        (1, 1, 1, None, None, None, 40, False),
        (1, 2, 2, 30, None, None, 40, True),
        (1, 3, 3, 30, None, None, 60, False),
        (1, 4, 4, 20, None, None, 40, False),
        (1, 11, 11, 6, None, None, 140, False),
        (1, 12, 12, 7, None, None, 140, True),
    ]


def test_career_milestones(report):
    stat_lines = [
        line(1, 1, points=250),
        line(2, 1, points=100),
        line(3, 1, points=None),
        line(3, 2, points=101),
    ]
    assert report(
        careers.career_milestones, games=results("WW"), player_statistics=stat_lines
    ) == [
        (1, "points", 100, 1, day(1), 250, 1, 1),
        (1, "points", 250, 1, day(1), 250, 1, 1),
        (2, "points", 100, 1, day(1), 100, 1, 1),
        (3, "points", 100, 2, day(2), 101, 2, 3),
    ]


def test_record_progression(report):
    stat_lines = [
        line(1, 1),
        line(2, 1, points=4),
        line(2, 2),
        line(3, 3, points=8),
        line(4, 4, points=8),
    ]
    assert report(
        careers.record_progression,
        games=[*results("WWW"), game(4, day(3))],
        player_statistics=stat_lines,
    ) == [
        ("points", 1, 1, day(1), 5, None, day(3)),
        ("points", 3, 3, day(3), 8, 5, None),
        ("points", 4, 4, day(3), 8, 5, None),
    ]


def test_player_team_stints(report):
    stat_lines = [
        line(1, n, team, num_minutes=0) for n, team in enumerate([1, None, 1, 2, 1], 1)
    ]
    games = [*results("WWWW"), game(5, NEXT_SEASON)]
    assert report(
        careers.player_team_stints, games=games, player_statistics=stat_lines
    ) == [
        (1, 1, 1, day(1), day(3), 2, None, False),
        (1, 2, 2, day(4), day(4), 1, 1, True),
        (1, 3, 1, NEXT_SEASON, NEXT_SEASON, 1, 2, False),
    ]


def test_teammate_pairs(report):
    """Player 3 misses one of the ten games, and players 4 and 5 have no team. A tie counts as an away win."""
    stat_lines = [
        row
        for n in range(1, 11)
        for row in (
            line(1, n, 2),
            line(2, n, 2, points=None),
            line(3, n, 2, num_minutes=n - 1),
        )
        + (line(4, n, None), line(5, n, None))
    ]
    actual = report(
        teammates.teammate_pairs,
        games=results("LLT" + "W" * 7),
        player_statistics=stat_lines,
    )
    assert actual == [(1, 2, 10, 3, 1, 50, day(1), day(10))]


def test_with_without_player(report):
    stat_lines = [
        line(1, 1),
        line(1, 2),
        line(1, 3),
        line(2, 2),
        line(2, 1, num_minutes=0),
        line(3, 1, 9),
    ]
    assert report(
        teammates.with_without_player,
        games=results("WLTW"),
        player_statistics=stat_lines,
    ) == [
        (2020, 1, 1, 2, 1, 2.5, 0, 0, None),
        (2020, 1, 2, 1, 0, -5, 1, 1, 10),
    ]


# Players 2, 3, 4 and 5 form a cycle in the teammate graph. Player 1 is only an opponent, and 6 and 7 have no team.
TEAMMATE_CYCLE_LINES = [
    line(person_id, game_id)
    for game_id, pair in enumerate([(2, 3), (3, 4), (4, 5), (5, 2)])
    for person_id in pair
]
TEAMMATE_CYCLE_LINES += [
    line(1, 0, 2),
    line(6, 0, None),
    line(7, 0, None),
    line(8, 0, num_minutes=0),
]


def test_teammate_components(report):
    actual = report(
        teammates.teammate_components, player_statistics=TEAMMATE_CYCLE_LINES
    )
    assert actual == [
        (1, 1, 1),
        (2, 2, 4),
        (3, 2, 4),
        (4, 2, 4),
        (5, 2, 4),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_teammate_separation(report):
    actual = report(
        teammates.teammate_separation, player_statistics=TEAMMATE_CYCLE_LINES
    )
    assert actual == [
        (1, None, None),
        (2, 0, None),
        (3, 1, 2),
        (4, 2, 3),
        (5, 1, 2),
        (6, None, None),
        (7, None, None),
    ]


def test_similar_rosters(report):
    rosters = {
        (1, 1): [1, 2, 3],
        (1, 2): [2, 3, 4],
        (2, 3): [1, 2, 5, 6],
        (None, 4): [1, 2, 3],
    }
    assert report(
        teammates.similar_rosters,
        games=[game(1, NEXT_SEASON), *results("WWW", 2)],
        player_statistics=[
            line(person_id, game_id, team)
            for (team, game_id), roster in rosters.items()
            for person_id in roster
        ],
    ) == [(1, 2020, 1, 2021, 2, 0.5)]


def test_player_name_index(report):
    player_rows = [
        *(make_person(n, " BÖ", "Bo-B") for n in range(1, 7)),
        make_person(7, None, "O'Łukas"),
    ]
    assert report(
        names.player_name_index, players=player_rows, player_statistics=[line(6, 1)]
    ) == [
        ("bo", 6, [6, 1, 2, 3, 4]),
        ("łu", 1, [7]),
        ("łuk", 1, [7]),
        ("łuka", 1, [7]),
    ]


def test_player_identity_clusters(report):
    spellings = [
        ("Zoë", "Vale"),
        (" ZOE", "Vales"),
        ("Zo", "Vales"),
        ("Zoa", "Vole"),
        ("Zoe", "Vael"),
        ("", "Vale"),
    ]
    player_rows = [
        make_person(n, *spelling, birth_date=date(1990, 1, 1))
        for n, spelling in enumerate(spellings, 1)
    ]
    missing_birth_date = [make_person(8, "Zoe", "Vale"), make_person(9, "Zoe", "Vale")]
    assert report(
        names.player_identity_clusters, players=player_rows + missing_birth_date
    ) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_approx_stat_quantiles(report):
    stat_lines = [
        line(n, 1, points=points)
        for n, points in enumerate([1, 2, 3, 4, 5, 6, 7, None])
    ]
    actual = report(
        sketches.approx_stat_quantiles, games=results("W"), player_statistics=stat_lines
    )
    assert actual == [
        *(
            (2020, "num_minutes", percentile, 8, 20)
            for percentile in (25, 50, 75, 90, 99)
        ),
        *(
            (2020, "points", percentile, 7, value)
            for percentile, value in {25: 2, 50: 4, 75: 6, 90: 7, 99: 7}.items()
        ),
    ]


def test_approx_common_stat_lines(report):
    scores = [5] * 1496 + [6] * 3 + [7, None]
    stat_lines = [
        line(n, 1, points=points, rebounds_total=1, assists=0)
        for n, points in enumerate(scores)
    ]
    actual = report(sketches.approx_common_stat_lines, player_statistics=stat_lines)
    assert actual == [(5, 1, 0, 1496, 1500), (6, 1, 0, 3, 1500)]
