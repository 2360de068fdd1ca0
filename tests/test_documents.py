"""Test game document extraction and parsing on synthetic pages, many of them intentionally malformed."""

import json
import random
import re
from datetime import datetime

from courtbook.ingest import flatten
from courtbook.ingest.documents import (
    parse_first_documents,
    first_successful_fetch,
    page_outcomes,
    parse_pages,
)
from courtbook.ingest.staging import get_field_groups, validate_batch
from courtbook.plans.loads import load_player_statistics
from courtbook.quality.landing import document_field_drift
from tests.building import (
    document,
    entry,
    html,
    page,
    script,
    make_team_side,
    make_table_df,
    write_tables,
)
from tests.comparing import collect_rows, to_sorted_tuples

VALID_SCRIPT = script(document(1))


def tagged(content: str, attributes: str = 'type="application/json"') -> str:
    return f"<script {attributes}>{content}</script>"


def parse_game_documents(spark, *games):
    pages_df = make_table_df(
        spark, "game_pages", [page(n, game) for n, game in enumerate(games)]
    )
    return parse_first_documents(pages_df, *get_field_groups())


def test_each_page_gets_first_matching_outcome(spark):
    html_by_outcome = {
        "ok": [
            tagged(VALID_SCRIPT, "id=a type='application/json'"),
            tagged(
                VALID_SCRIPT, '\n data-note="a > b"\n type = application/json defer'
            ),
            f'<SCRIPT TYPE="application/json">\n{VALID_SCRIPT}\n</SCRIPT >',
            tagged("{", 'type="application/ld+json"')
            + tagged("{", 'data-type="application/json"')
            + tagged(VALID_SCRIPT),
            f"<!-- {tagged('{')} -->{tagged(VALID_SCRIPT)}",
            "<script>write('<script type=\"application/json\">')</script>"
            + tagged(VALID_SCRIPT),
            tagged(VALID_SCRIPT) + tagged("{"),
            "<p>filler</p>" * 30_000 + tagged(VALID_SCRIPT),
            html({"unlisted": "1 < 2 </b>"}),
            html({"gameId": None}),
            html({"homeTeam": 5}),
        ],
        "no_script": [
            None,
            "",
            tagged(VALID_SCRIPT, 'type="Application/JSON"'),
            tagged(VALID_SCRIPT, "type=application/jsonp"),
            tagged(VALID_SCRIPT, "title=' type=\"application/json\"'"),
            f'<scripted type="application/json">{VALID_SCRIPT}</scripted>',
        ],
        "bad_json": [
            tagged(""),
            tagged(" "),
            tagged(VALID_SCRIPT[:-1]),
            tagged(VALID_SCRIPT[:90]) + tagged(VALID_SCRIPT),
            tagged(VALID_SCRIPT + "}"),
            tagged(VALID_SCRIPT + ";"),
            tagged(f"{VALID_SCRIPT},{VALID_SCRIPT}"),
            tagged(VALID_SCRIPT.replace('"', "'")),
            html(document(1))[:120],
        ],
        "no_game": [
            *map(html, [None, {}, [], [document(1)], "text", '{"gameId": 1}', 0]),
            *map(tagged, ["{}", "5", "null", '{"props": 1}', f"[{VALID_SCRIPT}]"]),
            tagged("{}") + tagged(VALID_SCRIPT),
        ],
    }
    cases = [
        (outcome, {"html": text})
        for outcome, texts in html_by_outcome.items()
        for text in texts
    ]
    cases += [("bad_status", {"http_status": status}) for status in (None, 503)]
    pages_df = make_table_df(
        spark,
        "game_pages",
        [page(n, **overrides) for n, (_, overrides) in enumerate(cases)],
    )
    for field_groups in ([], get_field_groups()):
        assert to_sorted_tuples(
            parse_pages(pages_df, *field_groups), "game_id", "outcome"
        ) == [(n, case[0]) for n, case in enumerate(cases)]


def test_fuzzed_json_outcomes_match_python_parser(spark):
    def get_expected_outcome(text: str) -> str:
        try:
            value = json.loads(text)
        except ValueError:
            return "bad_json"
        for key in ("props", "pageProps", "game"):
            value = value.get(key) if isinstance(value, dict) else None
        return "ok" if isinstance(value, dict) and value else "no_game"

    rng = random.Random(6)
    tokens = re.findall(r'"[^"]*"|\d+|\S', VALID_SCRIPT)
    texts = []
    fuzz_tokens = [
        *'{}[],:"\\',
        "",
        "null",
        "true",
        "1e999",
        "01",
        "-",
        "[{}]",
        '{"a": 1, "a": 2}',
        '"\t"',
        '"\\ud800"',
    ]
    for _ in range(3000):
        mutated_tokens = list(tokens)
        for _ in range(rng.choice([1, 1, 2])):
            mutated_tokens[rng.randrange(len(mutated_tokens))] = rng.choice(
                fuzz_tokens + tokens[:9]
            )
        texts.append("".join(mutated_tokens))
    pages_df = make_table_df(
        spark,
        "game_pages",
        [page(n, html=tagged(text)) for n, text in enumerate(texts)],
    )
    outcomes = to_sorted_tuples(
        parse_pages(pages_df, *get_field_groups()), "game_id", "outcome"
    )
    assert [
        (texts[n], outcome)
        for n, outcome in outcomes
        if outcome != get_expected_outcome(texts[n])
    ] == []


def test_malformed_field_is_null_without_affecting_other_fields(spark):
    players = [
        7,
        {
            "personId": 5.0,
            "firstName": 12,
            "familyName": 'O"é',
            "statistics": {"points": "9", "assists": 5.0},
        },
        {
            "personId": "006",
            "statistics": {"minutes": 34, "points": True, "assists": [1]},
        },
        {"personId": 7, "statistics": []},
        *(
            {"personId": invalid_id}
            for invalid_id in (
                "tbd",
                "",
                "-8",
                " 8",
                "8.0",
                8.5,
                True,
                2**63,
                {"id": 8},
            )
        ),
    ]
    [parsed_row] = collect_rows(
        parse_game_documents(
            spark,
            document(
                1,
                make_team_side(1, 100, players),
                make_team_side("2", 90, players={}, periods="none"),
            ),
        )
    )
    assert parsed_row["is_complete"]
    assert [
        (line["person_id"], line["minutes"], line["points"], line["assists"])
        for line in parsed_row["lines"]
    ] == [
        (None, None, None, None),
        (5, None, None, 5.0),
        (6, None, None, None),
        (7, None, None, None),
        *[(None, None, None, None)] * 9,
    ]
    assert (
        parsed_row["roster"][1]["first_name"],
        parsed_row["roster"][1]["family_name"],
    ) == (None, 'O"é')


def test_start_time_ignores_timezone_suffix(spark):
    start_times = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00-05:00",
        "2025-03-09",
        "2025-02-30T02:30:00",
    ]
    parsed_df = parse_game_documents(
        spark, *(document(1, gameEt=start_time) for start_time in start_times)
    )
    assert (
        to_sorted_tuples(parsed_df, "game_date", "is_complete")
        == [(None, False)] * 2 + [(datetime(2025, 3, 9, 2, 30), True)] * 3
    )


def test_selects_first_successful_fetch_within_three_attempts_even_if_incomplete(
    spark, tmp_path
):
    pages = [
        page(1, http_status=503),
        page(1, document(1, make_team_side(1, None)), attempt=2),
        page(1, attempt=3),
        page(2, attempt=4),
        *[page(3)] * 2,
    ]
    fetched_df = first_successful_fetch(spark, write_tables(tmp_path, game_pages=pages))
    assert to_sorted_tuples(
        fetched_df, "game_id", "attempt", "is_complete", "home_score"
    ) == [(1, 2, False, None), (3, 1, True, 100)]


def test_game_duration_is_derived_from_home_team_minutes(spark):
    minutes = ["240:00", "265:00", "120:00", "119:00", "", None, "bad"]
    games = [
        document(n, make_team_side(1, 9, statistics={"minutes": text}), duration="2:15")
        for n, text in enumerate(minutes)
    ]
    rows = to_sorted_tuples(
        flatten.game_rows(parse_game_documents(spark, *games)),
        "game_id",
        "game_duration",
    )
    assert [duration for _, duration in rows] == [48, 53, 24, 119, 2, 2, None]


def test_tied_game_has_away_team_as_winner_and_null_win_flags(spark):
    tied_game_df = parse_game_documents(
        spark, document(1, make_team_side(1, 100), make_team_side(2, 100), attendance=0)
    )
    assert to_sorted_tuples(
        flatten.game_rows(tied_game_df), "winner", "attendance"
    ) == [(2, None)]
    team_stats_df = flatten.team_statistic_rows(tied_game_df)
    assert to_sorted_tuples(
        team_stats_df, "team_id", "home", "win", "num_minutes", "bench_points"
    ) == [
        (1, True, None, 240, None),
        (2, False, None, 240, None),
    ]


def test_keeps_last_duplicate_period_and_excludes_overtime(spark):
    periods = [
        {"period": number, "score": score}
        for number, score in [(2, 20), (1, 25), ("2", 22), (5, 9)]
    ]
    team_stats_df = flatten.team_statistic_rows(
        parse_game_documents(spark, document(1, make_team_side(1, 76, periods=periods)))
    )
    assert to_sorted_tuples(
        team_stats_df.filter("home"), "q1_points", "q2_points", "q3_points", "q4_points"
    ) == [(25, 22, None, None)]


def test_keeps_players_without_statistics_and_drops_players_without_id(spark):
    away_team = make_team_side(
        2, 90, [entry(21, minutes="34:59"), {"personId": 22}, entry("tbd")]
    )
    player_stats_df = flatten.player_statistic_rows(
        parse_game_documents(spark, document(1, {"teamId": 1, "score": 100}, away_team))
    )
    assert to_sorted_tuples(
        player_stats_df, "person_id", "team_id", "num_minutes", "points"
    ) == [(21, 2, 34, 10), (22, 2, None, None)]


def test_duplicate_json_key_and_invalid_roster_entry_do_not_drop_players(
    spark, tmp_path
):
    home_team = make_team_side(
        1, 100, [entry(11), "n/a", entry(12, assists={}), entry(13)]
    )
    content = '{"build": 1, "build": 2, ' + script(document(1, home_team))[1:]
    source = write_tables(tmp_path, game_pages=[page(1, html=tagged(content))])
    assert to_sorted_tuples(
        page_outcomes(spark, source), "outcome", "roster_entries"
    ) == [("ok", 5)]
    loaded_rows = to_sorted_tuples(
        load_player_statistics(spark, source), "person_id", "points"
    )
    assert loaded_rows == [(11, 10), (12, 10), (13, 10), (21, 10)]
    assert to_sorted_tuples(validate_batch(spark, source), "violation", "n_rows") == [
        ("no_person_id", 1)
    ]


def test_field_drift_handles_deep_nesting_and_keeps_last_duplicate_key(spark, tmp_path):
    game_json = (
        '{"a b": 1, "a b": "[1]", "": {"x": null}, "deep": '
        + "[" * 14
        + "true, 1.5"
        + "]" * 14
        + "}"
    )
    game_page = page(1, html=tagged(script("GAME").replace('"GAME"', game_json)))
    drift_df = document_field_drift(
        spark, write_tables(tmp_path, game_pages=[game_page, game_page])
    )
    assert to_sorted_tuples(drift_df, "json_path", "json_type", "n_documents") == [
        ("", "object", 1),
        (".x", "null", 1),
        ("a b", "string", 1),
        *(("deep" + "[]" * depth, "array", 1) for depth in range(14)),
        *(("deep" + "[]" * 14, json_type, 1) for json_type in ("boolean", "number")),
    ]
