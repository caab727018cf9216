"""Test the feed parser against Python's JSON parser. All lines, valid or invalid, are synthetic."""

import json
import re
from datetime import datetime
from random import Random

from blocktally.sources.feed import NOTICE_COLUMNS, parse_feed
from tests.comparison import assert_rows, collect_rows
from tests.tables import END, make_df

KEY = "0x" + "ab" * 48


def line(delivery_id="7", key=f'"{KEY}"', time='"2024-01-05T10:00:07.25Z"', more=""):
    return f'{{"delivery_id":{delivery_id}, "builder_pubkey":{key}, "inserted_at":{time}{more}}}'


LINES = {
    "ok": [
        f" \t{line()}\r\n",
        line('"007"'),
        line(str(2**63 - 1)),
        line(r'"\u0037"'),
        line(time='"2024-02-29T23:59:59.999999Z"'),
        line(time='"0001-01-01T00:00:00Z"'),
        line(more=', "origin": {"delivery_id": "x"}, "seal": [1], "damage": 1'),
        line(more=', "long": ' + "9" * 1100),
    ],
    "malformed": [
        '{}],"items":[' + line(),
        '{}],"items":[{},' + line(),
        *(None, "", " ", "null", "7", '"text"', "[]", f"[{line()}]"),
        *(
            line() + suffix
            for suffix in (" x", line(), f",{line()}", ",", "}", ',{"seal":"1"}]}')
        ),
        line()[:-1],
        line().replace('"', "'"),
        line("007"),
        line(more=","),
        line(more=', "x": NaN'),
        line(more=', "x": "raw\ttab"'),
    ],
    "bad_id": [
        "{}",
        line(str(2**63)),
        line("null", key="null"),
        line().replace("delivery_id", "DELIVERY_ID"),
        *map(
            line,
            ["-0", "7.0", "7e2", '" 7"', '"+7"', r'"7\n"', '""', '"٧"', "true", "[7]"],
        ),
    ],
    "bad_key": [
        line(key="null", time="null"),
        *(
            line(key=json.dumps(key))
            for key in (KEY.upper(), KEY[:-1], KEY + "\n", KEY[2:], [KEY])
        ),
    ],
    "bad_time": [
        line(time=json.dumps(time))
        for time in (
            1704448807,
            "2023-02-29T00:00:00Z",
            "2024-01-05T24:00:00Z",
            "2024-01-05T23:59:60Z",
            "2024-01-05 10:00:07Z",
            "2024-01-05T10:00:07",
            "2024-01-05T10:00:07.Z",
            "2024-01-05T10:00:07.1234567Z",
            "2024-01-05T10:00:07+00:00",
            "0000-01-01T00:00:00Z",
        )
    ],
}


def parse_lines(spark, lines):
    feed = make_df(
        spark, "delivery_feed", [(n, END, text) for n, text in enumerate(lines)]
    )
    return parse_feed(feed).drop("line_id", "received_at")


def parse_in_python(text):
    try:
        record = json.loads(text, parse_int=str)
        delivery_id, key, time = (str(record.get(name)) for name in NOTICE_COLUMNS)
    except (ValueError, AttributeError):
        return "malformed", None, None, None
    if not re.fullmatch("[0-9]+", delivery_id) or int(delivery_id) >= 2**63:
        return "bad_id", None, None, None
    if not re.fullmatch("0x[0-9a-f]{96}", key):
        return "bad_key", None, None, None
    try:
        match = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?)Z", time)
        return (
            "ok",
            int(delivery_id),
            key,
            datetime.fromisoformat(match[1] if match else ""),
        )
    except ValueError:
        return "bad_time", None, None, None


def test_status_reports_first_validation_error(spark):
    expected = [(text, status) for status, lines in LINES.items() for text in lines]
    result = parse_lines(spark, [text for text, _ in expected])
    assert_rows(result.select("raw_line", "status"), expected)


def test_parser_matches_python_on_fuzzed_lines(spark):
    rng, lines = Random(0), []
    for _ in range(5000):
        characters = list(line("1234", more=', "x": [1.5, {"y": null}, "z"]'))
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(characters) + 1)
            characters[offset : offset + rng.randint(0, 1)] = rng.choice(
                [*'{}[]",:\\ 09.e-\n', ""]
            )
        lines.append("".join(characters))
    result = collect_rows(parse_lines(spark, lines))
    assert {row[1] for row in result} == set(LINES)
    assert [row for row in result if row[1:] != parse_in_python(row[0])] == []


def test_filter_does_not_duplicate_json_parsing(spark):
    feed = spark.range(3).selectExpr("id AS line_id", "string(id) AS raw_line")
    plan = (
        parse_feed(feed)
        .filter("status = 'ok'")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json(") == 1
