"""Test column expressions against expected values and pure Python reference implementations."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import length

from reviewlake.functions import dates, names, text
from reviewlake.functions.numbers import to_int
from reviewlake.session import settings
from tests.support import collect_rows, table


def apply_column_function(spark, function, values, data_type="string"):
    df = table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in collect_rows(df.select(function("x")))]


def assert_maps_to_expected(spark, function, expected: dict, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, function, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


@pytest.fixture(params=[True, False], ids=["ansi", "not ansi"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_to_int_parses_strings(any_mode):
    valid = {"4": 4, "4.7": 4, "-4.7": -4, "+3": 3, "03": 3, "5.": 5, " \t2\n\x0b": 2}
    valid |= {"-2147483648": -(2**31), "0" * 30: 0}
    invalid = [
        None,
        "",
        " ",
        ":",
        "abc",
        "3,5",
        ".5",
        "1e2",
        "５",
        "4\xa0",
        "4\u2028",
        "4 4",
        "--4",
        "2147483648",
    ]
    assert_maps_to_expected(any_mode, to_int, valid | dict.fromkeys(invalid))


def test_to_int_casts_numeric_types(any_mode):
    assert_maps_to_expected(
        any_mode,
        to_int,
        {4.7: 4, 1e7: 10**7, 1e-5: 0, 1e10: None, float("inf"): None, None: None},
        "double",
    )
    assert_maps_to_expected(any_mode, to_int, {5: 5, 2**40: None}, "bigint")


def test_parse_date_added(any_mode):
    valid = {
        "Tue Mar 05 23:30:00 -0800 2019": datetime(2019, 3, 6, 7, 30),
        "Sun Mar 5 23:30:00 +0530 2019": datetime(2019, 3, 5, 18),
        "  Sat Feb 29 00:00:00 -0000 2020 ": datetime(2020, 2, 29),
        "2019-03-07": datetime(2019, 3, 7),
        "1582-10-10": datetime(1582, 10, 10),
        "2019-03-10T02:30:00Z": datetime(2019, 3, 10, 2, 30),
    }
    invalid = [
        *(
            None,
            "",
            "unknown",
            "7/3/19",
            "2019-3-7",
            "2019-02-30",
            "0000-01-01",
            "2019-03-07\n",
            "\t2019-03-07",
        ),
        *(
            "2019-03-07T24:00:00Z",
            "2019-03-07T10:11:60Z",
            "2019-03-07T10:11:12",
            "2019-03-07 10:11:12Z",
        ),
        *(
            "tue Mar 05 23:30:00 -0800 2019",
            "Tue MAR 05 23:30:00 -0800 2019",
            "Xyz Mar 05 23:30:00 -0800 2019",
        ),
        *(
            "Fri Feb 29 23:30:00 -0800 2019",
            "Tue Mar 00 23:30:00 -0800 2019",
            "Tue Mar 05 23:30:00 -0860 2019",
        ),
        *("Tue Mar 05 23:30:00 +2500 2019", "Tue Mar  5 23:30:00 -0800 2019", "Tue Ma"),
    ]
    assert_maps_to_expected(
        any_mode, dates.parse_date_added, valid | dict.fromkeys(invalid)
    )


def test_parse_date_added_accepts_extra_formats(spark):
    expected = {
        "7/3/2019 Z": datetime(2019, 3, 7),
        "2019-03-08": datetime(2019, 3, 8),
        "junk": None,
    }
    assert_maps_to_expected(
        spark, lambda column: dates.parse_date_added(column, ["d/M/yyyy X"]), expected
    )


def test_date_truncation_uses_utc(spark):
    days = {
        "2020-01-01T00:00:00Z": date(2020, 1, 1),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
        None: None,
    }
    months = {timestamp: day and day.replace(day=1) for timestamp, day in days.items()}
    assert_maps_to_expected(
        spark, lambda column: dates.utc_day(dates.parse_date_added(column)), days
    )
    assert_maps_to_expected(
        spark, lambda column: dates.utc_month(dates.parse_date_added(column)), months
    )


TEXT_RULES = {
    text.trim_text: lambda value: value.strip(" "),
    text.normalize_text: lambda value: value.lower().strip(" "),
    text.text_length: len,
    text.is_blank: lambda value: not value.strip(" "),
    text.tokenize: lambda value: value.split(" "),
    text.word_count: lambda value: value.count(" ") + 1,
    text.standardize_case: lambda value: " ".join(
        w[:1].upper() + w[1:].lower() for w in value.strip(" ").split(" ")
    ),
    lambda column: text.has_min_length(column, 3): lambda value: len(value) >= 3,
}


@examples(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ  '-(1\t\n") | st.text("aZ  \xa0ßǆİÉя本\U0001f60d"), min_size=30
    )
)
def test_text_functions_match_python_reference(spark, values):
    result = table(spark, [(value,) for value in values], "x string").select(
        [function("x") for function in TEXT_RULES]
    )
    assert collect_rows(result) == [
        tuple(rule(value) for rule in TEXT_RULES.values()) for value in values
    ]


def test_text_functions_propagate_nulls(any_mode):
    (row,) = collect_rows(
        table(any_mode, [(None,)], "x string").select(
            [function("x") for function in TEXT_RULES]
        )
    )
    assert row == tuple(
        True if function is text.is_blank else None for function in TEXT_RULES
    )


def test_fingerprint_distinguishes_texts_differing_in_last_character(spark):
    values = [None, "", "short", "x" * 63, "x" * 64, "x" * 5000 + "a", "x" * 5000 + "b"]
    fingerprints = apply_column_function(spark, text.fingerprint, values)
    assert len(set(fingerprints)) == len(values)
    assert (
        max(
            apply_column_function(
                spark, lambda column: length(text.fingerprint(column)), values[1:]
            )
        )
        == 64
    )


def test_bare_words(spark):
    assert_maps_to_expected(
        spark,
        text.bare_words,
        {"so good!<br />été, 5 книг <3": ["so", "good", "été", "книг"], "123": []},
    )


def test_name_normalization(spark):
    assert_maps_to_expected(
        spark, names.fold_name, {"  Éva   ØST ": "éva øst", None: None}
    )
    assert_maps_to_expected(
        spark,
        names.plain_name,
        {"Réed-Poe,  ADA": "ada reed poe", "A. Re\u0301ed": "a reed", " . ": ""},
    )
    assert_maps_to_expected(
        spark, names.abbreviated, {"ada may reed": "a may reed", "ada": "ada"}
    )


def test_standardize_case_handles_final_sigma_after_single_letter(spark):
    assert (
        table(spark, [("ΩΣ ΟΔΟΣ",)], "x string")
        .select(text.standardize_case("x"))
        .first()[0]
        == "Ως Οδος"
    )
