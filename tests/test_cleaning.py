"""Test column cleaning and validation on individual values."""

import unicodedata
from datetime import date
from decimal import Decimal
from itertools import batched, filterfalse

import pytest

from courtbook.ingest.people import clean_player_bios
from courtbook.operators import cleaning
from courtbook.operators.validation import validate_rows
from courtbook.schemas import Table
from tests.building import make_df, write_tables
from tests.comparing import index_by_key, to_sorted_tuples


def apply_cleaning_step(spark, step, values) -> dict:
    df = make_df(
        spark, "given string, `the value` string", *((value, value) for value in values)
    )
    return dict(df.transform(step, ["the value"]).collect())


@pytest.mark.parametrize(
    ("step", "expected"),
    [
        (
            cleaning.normalize_nulls,
            {
                "": None,
                " \t\n": None,
                "\u00a0\u2003": None,
                " a ": " a ",
                "0": "0",
                None: None,
            },
        ),
        (
            cleaning.strip_accents,
            {
                "Dončić": "Doncic",
                "Şengün": "Sengun",
                "e\u0301": "e",
                "Łukasz Đorđe Søren ﬁ": "Łukasz Đorđe Søren ﬁ",
                " ": None,
            },
        ),
        (
            cleaning.recode_sentinels,
            {
                "Undrafted": -1,
                "UNDRAFTED": -1,
                " 2003 ": 2003,
                "n/a": None,
                "2.0": None,
                "": None,
            },
        ),
        (
            cleaning.height_to_inches,
            {
                "6-7": 79,
                "6-7-1": 79,
                "7 - 0": 84,
                "79": None,
                "6-": None,
                "6-x": None,
                "999999999-1": None,
                "": None,
            },
        ),
        (
            cleaning.duration_minutes,
            {
                "240:00": 240,
                "48:59": 48,
                "34:": 34,
                "PT265M00.00S": 265,
                "PT00M00.00S": 0,
            }
            | dict.fromkeys(
                [
                    "48",
                    "1:02:03",
                    "x:10",
                    "PT1H30M",
                    "PT30S",
                    "PT5M:1",
                    "nan:00",
                    "5d:00",
                    "--:--",
                    "",
                ]
            ),
        ),
        (
            cleaning.clock_minutes,
            {
                "34:30": 34.3,
                "34:5": 34.05,
                "0:59": 0.59,
                "34": 34.0,
                "34:00": 34.0,
                "1:02:03": 1.02,
                "1:123": 1.123,
            }
            | dict.fromkeys(["34:", ":30", "34.5", "PT34M30.00S", ""]),
        ),
    ],
)
def test_cleaning_steps(spark, step, expected):
    assert apply_cleaning_step(spark, step, expected) == expected


def test_strip_accents_matches_unicode_decomposition_across_scripts(spark):
    chars = [
        chr(code_point)
        for code_point in range(0x21, 0x20000)
        if unicodedata.category(chr(code_point))[0] in "LMS"
    ]
    texts = ["".join(chunk) for chunk in batched(chars, 500)]
    expected = {
        text: "".join(
            filterfalse(unicodedata.combining, unicodedata.normalize("NFD", text))
        )
        for text in texts
    }
    assert apply_cleaning_step(spark, cleaning.strip_accents, texts) == expected


def test_nulls_are_normalized_by_column_type(spark):
    df = make_df(
        spark, "a double, b string, c int", (float("nan"), "", 0), (0.0, "x", 1)
    )
    assert to_sorted_tuples(cleaning.normalize_nulls(df)) == [
        (None, None, 0),
        (0.0, "x", 1),
    ]


def test_recodes_flags_to_non_null_booleans_and_zero_to_null(spark):
    df = make_df(
        spark,
        "n int, flag string, crowd int",
        (1, "Y", 0),
        (2, "y", 5),
        (3, None, None),
    )
    recoded_df = cleaning.recode_sentinels(
        df, flags=["flag"], zero_is_unknown=["crowd"]
    )
    assert to_sorted_tuples(recoded_df) == [
        (1, True, None),
        (2, False, 5),
        (3, False, None),
    ]


def test_position_flags(spark):
    df = make_df(spark, "listed string", ("GUARD-forward",), ("G",), (" ",))
    assert to_sorted_tuples(cleaning.position_flags(df, "listed")) == [
        (" ", None, None, None),
        ("G", False, False, False),
        ("GUARD-forward", True, True, False),
    ]


def test_invalid_player_bios_are_dropped_or_flagged(spark, tmp_path):
    bios = [
        {
            "person_id": 1,
            "birthdate": "1998-04-12T00:00:00",
            "weight": " 215",
            "height": "79",
        },
        {"person_id": 2, "birthdate": "1998-02-30"},
        {"person_id": 3, "weight": "215 lbs"},
        {"person_id": 4, "height": "6-x"},
        {"person_id": 5},
        {"person_id": 5},
        {"person_id": None},
    ]
    cleaned_df = clean_player_bios(spark, write_tables(tmp_path, player_bios=bios))
    assert to_sorted_tuples(
        cleaned_df, "person_id", "birth_date", "body_weight", "height", "unreadable"
    ) == [
        (1, date(1998, 4, 12), 215, None, False),
        (2, None, None, None, True),
        (3, None, None, None, True),
    ]


def test_validation_reports_all_violations(spark):
    columns = {
        "id": "bigint",
        "name": "string",
        "n": "int",
        "span": "decimal(6,3)",
        "share": "double",
    }
    table = Table("things", columns, key=("id",), text_limits={"name": 2})
    df = make_df(
        spark,
        "label string, night int, id bigint, name string, n double, span double, share double",
        ("fine", 1, 1, "🏀🏀", 34.59, 999.9, 0.5),
        ("twin", 2, 1, None, None, None, None),
        ("long twin", 2, 1, "abc", None, None, None),
        ("keyless", 1, None, None, None, None, None),
        ("huge", 1, 2, None, 2.0**31, None, None),
        ("slow", 1, 3, None, None, 1000.0, None),
        ("endless", 1, 4, None, None, None, float("inf")),
    )
    rows_by_label = index_by_key(validate_rows(df, table, batch_key=["night"]), "label")
    assert (rows_by_label["fine"]["n"], rows_by_label["fine"]["span"]) == (
        34,
        Decimal("999.9"),
    )
    assert {label: row["violations"] for label, row in rows_by_label.items()} == {
        "fine": [],
        "twin": ["duplicate_key"],
        "long twin": ["duplicate_key", "too_long"],
        "keyless": ["null_key"],
        **dict.fromkeys(["huge", "slow", "endless"], ["out_of_range"]),
    }
