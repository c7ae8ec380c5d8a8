"""Generate small test datasets. All rows are synthetic, and many are intentionally corrupted."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_EVENTS_SCHEMA = pa.schema(
    {
        "event_time": pa.timestamp("us"),
        "event_type": pa.string(),
        "product_id": pa.int64(),
        "price": pa.decimal128(19, 2),
        "user_id": pa.int64(),
        "user_session": pa.string(),
        "source_table": pa.string(),
    }
)
_ITEMS_SCHEMA = pa.schema(
    {
        "product_id": pa.int64(),
        "category_id": pa.int64(),
        "category_code": pa.string(),
        "brand": pa.string(),
    }
)
_LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
_SCHEMAS = {
    "shop_events": _EVENTS_SCHEMA,
    "new_events": _EVENTS_SCHEMA,
    "product_catalog": _ITEMS_SCHEMA,
    "product_updates": _ITEMS_SCHEMA,
    "event_csv_lines": _LINES_SCHEMA,
    "item_csv_lines": _LINES_SCHEMA,
}

# Cover reporting period and month boundaries, and a DST gap in the test time zone.
_BASE_TIMESTAMPS = [
    "2022-09-30 23:59:59",
    "2022-10-02 00:30:00",
    "2022-11-30 23:59:59",
    "2023-02-28 23:59:59",
]
_OFFSET_SECONDS = [
    0,
    0,
    0.5,
    1,
    1,
    1.000001,
    2,
    3,
    5,
    -1,
    1800,
    1800.000001,
    3600,
    -86400,
    -86400.5,
]
_EVENT_TYPES = ["view", "cart", "purchase"] * 4 + [
    "remove_from_cart",
    "Purchase",
    "purchase ",
    "",
    "aperçu",
    None,
]
_PRICES = [
    "28.00",
    "43.00",
    "35.50",
    "30.01",
    "27.99",
    "4.90",
    "0.00",
    "-3.10",
    "199.99",
    None,
]
_SOURCES = [
    "data_2022_oct",
    "data_2022_OCT",
    "Data_2022_nov",
    "data/2023 é*",
    "staff_trial",
    "",
]
_FILE_NAMES = [
    "data_2022_oct.csv",
    "datax2023 [kiosk] 100%é.csv",
    "_data_2022.csv",
    "item.csv",
    "data_2022_nov.CSV",
]


def write_shop_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_events(
    rng: random.Random, count: int, max_day_offset: int, sources: list[str]
) -> list[tuple]:
    rows = []
    for _ in range(count):
        if rng.random() < 0.6:
            event_time = datetime.fromisoformat(
                rng.choice(_BASE_TIMESTAMPS)
            ) + timedelta(seconds=rng.choice(_OFFSET_SECONDS))
            user_id = rng.choice([None, -4, 0, 2**40, *range(1, 9)])
        else:
            user_id = rng.randrange(10, 70)
            day_offset = min(
                rng.randrange(user_id * 3 - 30, user_id * 3 + 10), max_day_offset
            )
            event_time = datetime(2022, 9, 28) + timedelta(
                days=day_offset + 31 * (95 <= day_offset < 126), hours=rng.randrange(3)
            )
        price = rng.choice(_PRICES)
        session_id = rng.choice(
            [
                None,
                rng.randrange(400),
                *[1000 + (user_id or 0) % 99 * 3 + event_time.month % 3] * 4,
            ]
        )
        row = (
            event_time,
            rng.choice(_EVENT_TYPES),
            rng.choice([None, -7, 0, 1, 1, 1, *range(2, 14)]),
            price and Decimal(price),
            user_id,
            (
                None
                if session_id is None
                else f"{session_id:08x}-abcd-4000-8000-000000000000"
            ),
            rng.choice(sources),
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 5])
    return rows


def _generate_items(rng: random.Random, product_ids: range) -> list[tuple]:
    return [
        (
            rng.choice([None, *product_ids]),
            rng.choice([None, 0, 7300000000000000001, 7300000000000000002]),
            rng.choice(
                [None, None, "", "home.care.brush", "home..tray", "büro.", "null"]
            ),
            rng.choice(
                [None, None, "", "Acme", "acme ", 'a, "b" \\', "～", "\U0001f6d2"]
            ),
        )
        for _ in range(2 * len(product_ids))
    ] + [(product_ids.stop, None, None, None)]


def _format_csv_line(rng: random.Random, values: tuple) -> str:
    def format_field(value) -> str:
        text = str(value)
        if isinstance(value, datetime):
            text += rng.choice(["", " UTC", "+02:00"])
        if isinstance(value, Decimal) and rng.random() < 0.3:
            text = f"{'-' * (value < 0)}${abs(value):,}4"
        must_quote = not text or "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    return ",".join("" if value is None else format_field(value) for value in values)


def _make_file_lines(
    file_name: str, header: str | None, lines: list[str]
) -> list[tuple]:
    numbered_lines = [(file_name, 2 + 3 * i, line) for i, line in enumerate(lines)]
    return (
        numbered_lines if header is None else [(file_name, 1, header), *numbered_lines]
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables that combine ties, boundary values, nulls and duplicates. January has no events."""
    rng = random.Random(seed)
    historical_events = _generate_events(rng, 900, 156, _SOURCES)

    def generate_event_lines(count: int) -> list[str]:
        return [
            _format_csv_line(rng, row[:6])
            for row in _generate_events(rng, count, 156, _SOURCES)
        ]

    valid_line = "2022-10-05 10:00:00,view,1,1.00,1,"
    malformed_lines = [
        "",
        valid_line + ",",
        '"' + valid_line,
        valid_line.replace("10-05", "02-30"),
        valid_line.replace("1.00", "1e3"),
        valid_line + "x",
    ]
    event_csv_rows = [
        *(
            row
            for file_name in _FILE_NAMES
            for row in _make_file_lines(
                file_name, valid_line, generate_event_lines(120)
            )
        ),
        *_make_file_lines("data_2022_headless.csv", None, generate_event_lines(20)),
        *_make_file_lines(
            "data_2023_broken.csv", "", generate_event_lines(10) + malformed_lines
        ),
        *_make_file_lines("data_2023_apr.csv", "header only", []),
    ]
    item_lines = [_format_csv_line(rng, row) for row in _generate_items(rng, range(11))]
    return {
        "shop_events": historical_events,
        "new_events": _generate_events(
            rng, 250, 190, ["data_2022_oct", "data_2023_late"]
        )
        + [(*row[:6], "data_2023_late") for row in historical_events[::9]],
        "product_catalog": _generate_items(rng, range(11)),
        "product_updates": _generate_items(rng, range(6, 16)),
        "event_csv_lines": event_csv_rows,
        "item_csv_lines": _make_file_lines("item.csv", "", item_lines)
        + _make_file_lines("draft.csv", "", ["1,2,3", "x,,,", ",,,"]),
    }
