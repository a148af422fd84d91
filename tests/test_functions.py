from datetime import date

import pytest
from pyspark.sql import functions as F

from routemart.functions.dates import parse_compact_date, parse_day_first_date
from routemart.functions.geo import great_circle_km
from routemart.functions.keys import is_current, extract_natural_key, surrogate_key
from routemart.functions.text import normalize_name
from tests.support import day, frame


def apply_to_texts(spark, column_func, texts) -> dict:
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_func("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsers_accept_only_valid_dates_in_exact_format(spark, sql_conf, ansi):
    sql_conf({"spark.sql.ansi.enabled": ansi})
    # Synthetic dates, deliberately malformed for this test.
    invalid_dates = [
        "29-02-2021",
        "1-3-2021",
        "01-03-21",
        "2021-03-01",
        "01-03-2021\n",
        " 01-03-2021",
    ]
    invalid_dates += ["01/03/2021", "00-00-0000", "01-01-0000", "٠١-٠٣-٢٠٢١", "", None]
    expected = {"29-02-2020": date(2020, 2, 29)} | dict.fromkeys(invalid_dates)
    assert apply_to_texts(spark, parse_day_first_date, expected) == expected

    expected = {"20200229": date(2020, 2, 29)} | dict.fromkeys(
        ["20210229", "00000000", "202002290"]
    )
    assert apply_to_texts(spark, parse_compact_date, expected) == expected


def test_natural_key_round_trips_through_surrogate_key(spark):
    codes = ["A", "a|b|20200101", "", "line\nbreak", None]
    versions_df = frame(
        spark,
        "code string, __start_date date, __end_date date",
        [(code, day(0), day(5)) for code in codes],
    )
    keyed_df = versions_df.withColumn("sid", surrogate_key("code"))
    keyed_df = keyed_df.withColumn("back", extract_natural_key("sid"))
    rows_by_code = {row.code: row for row in keyed_df.collect()}
    assert rows_by_code["A"].sid == "A|20210104|20210109"
    assert rows_by_code[None].sid is None
    assert all(row.back == code for code, row in rows_by_code.items())


def test_is_current_treats_end_date_as_inclusive(spark):
    versions_df = frame(spark, "__end_date date", [(day(n),) for n in (4, 5, 6)])
    assert [row[0] for row in versions_df.select(is_current(day(5))).collect()] == [
        0,
        1,
        1,
    ]


def test_normalize_name_standardizes_case_spaces_and_unicode_form(spark):
    expected = {
        "  CAFE\u0301   Mo ": "caf\u00e9 mo",
        "Cafe\tMo": "cafe\tmo",
        "  ": "",
        None: None,
    }
    assert apply_to_texts(spark, normalize_name, expected) == expected


def test_great_circle_distances(spark):
    points = [
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 30.0, -12.0, -150.0),
        (None, 1.0, 1.0, 1.0),
    ]
    points_df = frame(spark, "a double, b double, c double, d double", points)
    distances_df = points_df.select(F.round(great_circle_km("a", "b", "c", "d"), 1))
    assert [row[0] for row in distances_df.collect()] == [111.2, 20015.1, None]
