"""Which landed lines are JSON objects, and which record fields are strings.  All lines are made up."""

import datetime as dt

import pytest
from tests.helpers import event, lines_df

from socialpulse.operators import posts, staging, words

TIME = "2025-03-03T00:00:00"
GOOD = f'{{"timestamp":"{TIME}","path":"a.b.c.post/1"}}'


def staged(spark, *lines):
    return {r.line_no for r in staging.stage_events(lines_df(spark, list(lines))).collect()}


@pytest.mark.parametrize(
    "line",
    [
        GOOD.replace('"', "'"), GOOD + "}", f"{GOOD} {GOOD}", f"{GOOD},{GOOD}", f"[{GOOD}]", "null", "5", "", GOOD[:-1],
        GOOD + "]", GOOD + "] junk", GOOD + "],[", GOOD + "] {}", GOOD + "]}", GOOD + "} {", GOOD + ",", "," + GOOD, "] " + GOOD, "{}", "[],[]",
        f'{GOOD},{{"timestamp":"{TIME}"}}] junk',
        GOOD.replace('"a.b.c.post/1"', "NaN"), GOOD.replace(TIME, TIME + "\\n"),
    ],
)
def test_rejected(spark, line):
    assert staged(spark, line, GOOD) == {2}


def test_json_white_space_around_an_object(spark):
    assert staged(spark, GOOD + "\r", "\t" + GOOD + " ", " \n" + GOOD) == {1, 2, 3}


def test_text_of_records_that_are_strings_or_repeat_a_key(spark):
    inner = f'{{"timestamp":"{TIME}","path":"a.b.c.post/1","record":"{{\\"text\\":\\"inner\\"}}"}}'
    twice = f'{{"timestamp":"{TIME}","path":"a.b.c.post/1","record":{{"text":"one","text":"two"}}}}'
    rows = staging.stage_events(lines_df(spark, [inner, twice])).orderBy("line_no").collect()
    assert [r.record_text for r in rows] == [None, '"two"']


def test_languages_are_strings_only(spark):
    def post(langs):
        return event(TIME, "a.b.c.post/1", record={"text": "word", "langs": langs})

    lines = lines_df(spark, [post([5, "en"]), post(["en", "de", "en"]), post([None]), post("en")])
    counted = {(r.ts_date, r.lang): r.posts for r in posts.posts_per_language_per_day(lines).collect()}
    day = dt.date(2025, 3, 3)
    assert counted == {(day, "en"): 2, (day, "de"): 1, (day, None): 2}
    assert {(r.lang, r.word_count) for r in words.top_words_by_language(lines).collect()} == {("en", 1)}


def test_each_line_is_parsed_once(spark):
    plan = staging.stage_events(lines_df(spark, [GOOD]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
