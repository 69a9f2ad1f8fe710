"""Tests comparing column expressions with Python's built-in string, date and JSON handling."""

from __future__ import annotations

import json
from datetime import date

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from blotter.frames import create_literal_df
from blotter.functions.force import stated_level
from blotter.functions.text import WHITE_SPACE, strip, title_case
from blotter.operators.cleaning import with_calendar
from blotter.quality.files import json_field_inventory
from blotter.schemas import TEXT, struct_of
from tests.helpers import collect_sorted_rows, write_tables

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, texts):
    df = create_literal_df(spark, [(text,) for text in texts], struct_of(text=TEXT))
    return df.select(column_fn(col("text"))).toArrow().column(0).to_pylist()


def text_batch_strategy(alphabet):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=8).map("".join),
        min_size=60,
        max_size=60,
    )


@batch_settings
@given(text_batch_strategy(WHITE_SPACE + "aé\u200b\ufeff\U0001f600"))
def test_strip_matches_python(spark, texts):
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]


@batch_settings
@given(text_batch_strategy("aZ éÖßǆİﬁ-'_9$\\\n\xa0\u0301中\U0001f600\U00010428"))
@example(["OLD  KILN", "o'dell 9a", "ΟΔΟΣ ΟΔΟΣ"])
def test_title_case_matches_python(spark, texts):
    assert evaluate(spark, title_case, texts) == [text.title() for text in texts]


def test_stated_level_extracts_first_level_number(spark):
    levels = {
        "LEVEL 02": 2,
        "Sublevel\x1f10": 10,
        "Level unclear, later level3, then Level 1": 3,
        "Level " + "0" * 30 + "7": 7,
        "Level 9223372036854775807": 2**63 - 1,
        "Level 9223372036854775808, Level 1": None,
        "Level -2": None,
        "Level ٣": None,
        None: None,
    }
    assert evaluate(spark, stated_level, levels) == list(levels.values())


def test_with_calendar_uses_wall_clock_time_and_truncates_seconds(spark):
    times = [
        ("2021-03-14T02:30:59.999",),
        ("0001-01-01",),
        ("2023-02-29",),
        (" 2021-03-14",),
        ("2021-03-14T02",),
    ]
    calendar_df = with_calendar(
        create_literal_df(spark, times, struct_of(occured_date_time=TEXT))
    )
    assert collect_sorted_rows(calendar_df) == [
        (date(1, 1, 1), "00:00", 1, 1, "Monday", 0),
        (date(2021, 3, 14), "02:30", 2021, 3, "Sunday", 2),
        *[(None,) * 6] * 3,
    ]


def decode(text):
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


def test_field_inventory_distinguishes_types_and_counts_duplicate_keys_once(
    spark, tmp_path
):
    long_string = json.dumps('"\\' * 50_000)
    text = rf'[{{"beat": 1, "beat": "1", "": [], "a\"": {{"x": 1, "x": 2}}, "n": {long_string}}}, {{"n": "true"}}]'
    inventory_df = json_field_inventory(
        spark, write_tables(tmp_path, raw_files=[(1, "a.json", text)])
    )
    assert collect_sorted_rows(inventory_df) == [
        ("", "array", 1, 1, False),
        ('a"', "object", 1, 1, False),
        ("beat", "string", 1, 1, True),
        ("n", "string", 2, 1, False),
    ]
