"""Tests for reading CSV exports. All lines are synthetic, and some are deliberately malformed."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, transform

from tests.support import assert_same_rows
from tillhouse.functions.csv_fields import split_fields, unquote
from tillhouse.plans import loading
from tillhouse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tillhouse.sources.csv_files import (
    Exports,
    load_events_csv,
    load_items_csv,
    parse_lines,
)
from tillhouse.sources.datasets import LINE_COLUMNS
from tillhouse.sources.line_archive import unpack
from tillhouse.sources.literals import create_literal_df

SESSION_ID = "0123abcd-0000-4000-8000-00000000beef"
VALID_LINE = f"2022-10-05 10:00:00,view,1,1.00,1,{SESSION_ID}"

VALID_FIELD_CASES = [
    ("event_time", "2022-10-02 00:30:00 UTC", datetime(2022, 10, 2, 0, 30)),
    (
        "event_time",
        "2024-02-29 23:59:59.5-11:30",
        datetime(2024, 2, 29, 23, 59, 59, 500000),
    ),
    ("event_time", '"2022-10-05 10:00:00.000001"', datetime(2022, 10, 5, 10, 0, 0, 1)),
    ("event_type", "", None),
    ("event_type", '""', ""),
    ("event_type", '" a,""b"" \\"', ' a,"b" \\'),
    ("event_type", "null", "null"),
    ("event_type", '"' + 'x"",' * 50_000 + '"', 'x",' * 50_000),
    ("product_id", "-2147483648", -(2**31)),
    ("product_id", "0" * 40 + "7", 7),
    ("user_id", "9223372036854775807", 2**63 - 1),
    ("price", '"-$1,2,34.565"', Decimal("-1234.57")),
    ("price", "0.004" + "9" * 60, Decimal("0.00")),
    ("price", "9999999999999999.995", Decimal(10**16)),
    ("user_session", SESSION_ID.upper(), SESSION_ID),
]
INVALID_FIELD_VALUES = {
    "event_time": [
        "",
        "2022-10-05",
        "2022-10-05T10:00:00",
        "2023-02-29 10:00:00",
        "2022-10-05 24:00:00",
        "2022-10-05 23:59:60",
        "2022-10-05 10:00:00.1234567",
        "2022-10-05 10:00:00Z",
        "0000-01-01 00:00:00",
    ],
    "product_id": ['""', "2147483648", "+1", " 1", "1.0", "١", "1\r"],
    "user_id": ["9223372036854775808", "1e3"],
    "price": ["$-1", ".5", "1.", '"1,,0"', '"1,"', "1" * 17, "€1", "NaN"],
    "user_session": [
        SESSION_ID.replace("-", ""),
        SESSION_ID[:-1],
        SESSION_ID[:-1] + "g",
        '""',
    ],
}


def make_line_with_field(column: str, text: str) -> str:
    fields = dict(zip(EVENT_COLUMNS, VALID_LINE.split(",")))
    return ",".join({**fields, column: text}.values())


def parse_event_lines(spark, lines: list[str]):
    df = create_literal_df(spark, enumerate(lines), "line_no int, line_text string")
    return sorted(parse_lines(df, EVENT_SCHEMA).collect())


def test_parses_valid_field_formats(spark):
    rows = parse_event_lines(
        spark,
        [make_line_with_field(column, text) for column, text, _ in VALID_FIELD_CASES],
    )
    assert [
        (row.problem, row[case[0]]) for row, case in zip(rows, VALID_FIELD_CASES)
    ] == [(None, c[2]) for c in VALID_FIELD_CASES]


def test_invalid_field_reports_column_and_nulls_all_values(spark):
    cases = [
        (column, text)
        for column, texts in INVALID_FIELD_VALUES.items()
        for text in texts
    ]
    rows = parse_event_lines(spark, [make_line_with_field(*case) for case in cases])
    assert [(row.problem, text) for row, (_, text) in zip(rows, cases)] == cases
    assert {row[name] for row in rows for name in EVENT_COLUMNS} == {None}


def test_error_precedence_is_quoting_then_field_count_then_leftmost_column(spark):
    cases = {
        'a"b': "quoting",
        make_line_with_field("event_type", '"view"x'): "quoting",
        make_line_with_field("event_type", '"view""'): "quoting",
        "": "field_count",
        VALID_LINE + ",": "field_count",
        "2022-10-05 10:00:00,view,x,y,z,": "product_id",
    }
    assert {
        row.line_text: row.problem for row in parse_event_lines(spark, list(cases))
    } == cases


@pytest.mark.parametrize("header", [VALID_LINE, "", "﻿when,what"])
def test_skips_only_first_line_regardless_of_file_splits(
    spark, tmp_path, settings, header
):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    lines = [
        header,
        *(make_line_with_field("user_id", str(user)) for user in range(30)),
        "",
        header,
    ]
    (tmp_path / "a b%20[c].csv").write_bytes(
        "".join(line + "\r\n" for line in lines).encode()
    )
    (tmp_path / "short.csv").write_text("header\nlast line without an end")
    (tmp_path / "ignored.CSV").write_text("header\nline\n")

    expected = [
        ("a b%20[c].csv", line_no, line)
        for line_no, line in enumerate(lines[1:], start=2)
    ]
    expected.append(("short.csv", 2, "last line without an end"))
    assert_same_rows(Exports.find(spark, str(tmp_path)).numbered_lines(), expected)


def test_unpacking_archive_into_part_files_preserves_lines(spark, tmp_path):
    lines = [("big.csv", i * 2, f"line {i}\r") for i in range(1, 200)] + [
        ("../x.csv", 5, "")
    ]
    output_dir = str(tmp_path / "unpacked")
    unpack(
        create_literal_df(spark, [("big.csv", 1, "head"), *lines], LINE_COLUMNS),
        output_dir,
        min_part_lines=10,
    )
    actual = Exports.find(spark, output_dir).data_lines()
    assert len(actual.inputFiles()) > 3
    assert_same_rows(actual, [(name, text) for name, _, text in lines])


def test_strict_readers_fail_on_malformed_line_even_if_no_column_is_read(
    spark, tmp_path
):
    (tmp_path / "item.csv").write_text('head\n1,7300000000000000001,"",\n')
    (tmp_path / "events.csv").write_text(
        f"head\n{VALID_LINE}\n{make_line_with_field('price', 'free')}\n"
    )
    assert_same_rows(
        load_items_csv(spark, str(tmp_path / "item.csv")),
        [(1, 7300000000000000001, "", None)],
    )
    with pytest.raises(
        SparkRuntimeException, match=r"bad line in events.csv \(price\)"
    ):
        load_events_csv(spark, str(tmp_path / "events.csv")).count()
    with pytest.raises(FileNotFoundError):
        load_events_csv(spark, str(tmp_path / "missing.csv"))


def test_malformed_line_empties_only_its_table_and_is_reported(store, tmp_path, caplog):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "first.csv").write_text(f"head\n{VALID_LINE}\n{VALID_LINE}\n")
    for content in [VALID_LINE, f"{VALID_LINE}\n{VALID_LINE[:30]}"]:
        (export_dir / "second.csv").write_text(f"head\n{content}\n")
        with store.transaction() as tx:
            results = loading.load_csv_directory(tx, str(export_dir))

    assert results == [
        loading.LoadResult("first", 2, {}),
        loading.LoadResult("second", 2, {"field_count": 1}),
    ]
    assert "second.csv was not loaded" in caplog.text
    assert store.snapshot().marks[loading.FAILED_LOADS] == {
        "second": {"field_count": 1}
    }
    assert [store.read(name).count() for name in ("first", "second")] == [2, 0]
    assert store.read("second").dtypes == store.read("first").dtypes


def test_reload_with_quarantine_overwrites_both_tables(spark, store):
    for lines in ([VALID_LINE, VALID_LINE, "old junk"], ["junk", VALID_LINE]):
        with store.transaction() as tx:
            numbered_lines = [
                ("a.csv", line_no, line) for line_no, line in enumerate(lines, start=2)
            ]
            loading.load_with_quarantine(
                tx, create_literal_df(spark, numbered_lines, LINE_COLUMNS)
            )
    assert_same_rows(
        store.read(loading.QUARANTINE), [("a.csv", 2, "junk", "field_count")]
    )
    assert_same_rows(store.read(loading.LOADED_LINES).select("line_no"), [(3,)])


def reference_split(line: str) -> list[str | None] | None:
    """Split a CSV line character by character, returning None if its quoting is invalid."""
    fields, text, state = [], "", "start"
    for character in line + ",":
        if character == "," and state != "quoted":
            fields.append(None if state == "start" else text)
            text, state = "", "start"
        elif character == '"' and state != "plain":
            text += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            text = text + character
            state = "quoted" if state == "quoted" else "plain"
    return fields if state == "start" else None


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('",é\\', repeat=length)
    ]
    df = create_literal_df(spark, [(line,) for line in lines], "line string")
    actual = df.select("line", transform(split_fields(col("line")), unquote))
    assert dict(actual.collect()) == {line: reference_split(line) for line in lines}
