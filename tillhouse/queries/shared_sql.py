"""Shared DuckDB SQL fragments for logic used by multiple queries."""

EVENT = "event_time, event_type, product_id, price, user_id, user_session"
ATTRIBUTE_COLUMNS = "category_id, category_code, brand"
DAY = "event_time::date"
MONTH = "date_trunc('month', event_time)::date"
REVENUE = "coalesce(sum(price), 0)::decimal(29,2)"
PURCHASE_REVENUE = (
    "coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::decimal(29,2)"
)
IN_PERIOD = "event_time BETWEEN '2022-10-01 00:00:00' AND '2023-02-28 23:59:59'"
CONTROL_TOTALS = f"""count(event_time) AS row_count, count(DISTINCT user_id) AS users, {REVENUE} AS price_total,
    min(event_time) AS first_time, max(event_time) AS last_time"""

EVENTS_SQL = f"(SELECT {EVENT} FROM shop_events)"
EVENTS_WITH_DELIVERY_SQL = (
    f"(SELECT {EVENT} FROM shop_events UNION ALL SELECT {EVENT} FROM new_events)"
)
PURCHASE_EVENTS_SQL = f"(SELECT {EVENT} FROM shop_events WHERE event_type = 'purchase')"
PERIOD_PURCHASES_SQL = f"(SELECT * FROM {PURCHASE_EVENTS_SQL} WHERE {IN_PERIOD})"
KNOWN_PURCHASES_SQL = f"(SELECT * FROM {PURCHASE_EVENTS_SQL} WHERE user_id IS NOT NULL)"
BUYER_TOTALS_SQL = f"""(
    SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases, {REVENUE} AS spend
    FROM {KNOWN_PURCHASES_SQL} GROUP BY user_id)"""


def with_dedup_flag(events: str, keys: str = "event_type, product_id") -> str:
    """Build SQL that adds a per-key row number (`seq`) and flags the events retained by deduplication (`kept`)."""
    return f"""(
    SELECT *, row_number() OVER history AS seq,
        coalesce(event_time - lag(event_time) OVER history > INTERVAL 1 SECOND, true) AS kept
    FROM {events}
    WINDOW history AS (
        PARTITION BY {keys} ORDER BY event_time, price NULLS LAST, user_id NULLS LAST, user_session NULLS LAST))"""


def deduplicated(events: str, keys: str = "event_type, product_id") -> str:
    return f"(SELECT {EVENT} FROM {with_dedup_flag(events, keys)} WHERE kept)"


def resolve_catalog(items: str) -> str:
    return f"""(
    SELECT product_id, {ATTRIBUTE_COLUMNS}, count(*) OVER (PARTITION BY product_id) AS candidates
    FROM (
        SELECT *, (category_id IS NOT NULL)::int + (category_code IS NOT NULL)::int + (brand IS NOT NULL)::int AS known
        FROM {items})
    WHERE product_id IS NOT NULL AND known > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY known DESC, category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST) = 1)"""


def enriched(events: str, items: str = "product_catalog") -> str:
    return f"(SELECT e.*, {ATTRIBUTE_COLUMNS} FROM {events} e LEFT JOIN {resolve_catalog(items)} USING (product_id))"


STATUS = """CASE
    WHEN first_time > latest_time - INTERVAL 30 DAY THEN 'New customer'
    WHEN last_time > latest_time - INTERVAL 30 DAY THEN 'Platino'
    WHEN last_time > latest_time - INTERVAL 60 DAY THEN 'Oro'
    WHEN last_time > latest_time - INTERVAL 90 DAY THEN 'Plata'
    ELSE 'Inactive customer' END"""


def classified(events: str) -> str:
    return f"""(
    SELECT *, {STATUS} AS status, if(status LIKE '% customer', status, 'Loyal customer') AS segment
    FROM (
        SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
            max(max(event_time)) OVER () AS latest_time,
            count(*) FILTER (event_type = 'purchase') AS purchases, {PURCHASE_REVENUE} AS spend
        FROM {events} GROUP BY user_id))"""


def daily_sales(events: str) -> str:
    return f"""(
    SELECT {DAY} AS day, count(*) AS purchase_rows, {REVENUE} AS revenue, count(DISTINCT user_id) AS buyers,
        revenue::double / nullif(buyers, 0) AS spend_per_buyer
    FROM {events} WHERE event_type = 'purchase' GROUP BY 1)"""


def _parse_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def money(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '-?\$?[0-9](,?[0-9]){{0,15}}(\.[0-9]+)?')
        THEN round(try_cast(regexp_extract(translate({expr}, '$,', ''), '[^.]*(\..{{1,3}})?') AS decimal(20,3)), 2)
        END::decimal(19,2)"""


def split_lines(archive: str) -> str:
    """Build SQL that splits an archive's data lines into a field list `f`, with a `well_quoted` flag."""
    return f"""(
    SELECT file_name, line_no,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_quoted,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), nullif(x, ''))) AS f
    FROM {archive} WHERE line_no <> 1)"""


def _build_validation_sql(archive: str, columns: dict[str, str]) -> str:
    column_checks = " ".join(
        f"WHEN {name} IS NULL AND (f[{position}] IS NOT NULL OR {name == 'event_time'}) THEN '{name}'"
        for position, name in enumerate(columns, start=1)
    )
    return f"""(
    SELECT file_name, line_no,
        CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(f) <> {len(columns)} THEN 'field_count'
            {column_checks} END AS problem,
        {", ".join(columns)}
    FROM (SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}
        FROM {split_lines(archive)}))"""


_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)( UTC|[+-]\d\d:\d\d)?"

JUDGED_EVENT_LINES_SQL = _build_validation_sql(
    "event_csv_lines",
    {
        "event_time": f"""CASE WHEN regexp_full_match(f[1], '{_TIMESTAMP_PATTERN}') AND f[1] NOT LIKE '0000%'
            THEN try_cast(regexp_extract(f[1], '{_TIMESTAMP_PATTERN}', 1) AS timestamp) END""",
        "event_type": "f[2]",
        "product_id": _parse_integer("f[3]", "int"),
        "price": money("f[4]"),
        "user_id": _parse_integer("f[5]", "bigint"),
        "user_session": """CASE WHEN regexp_full_match(f[6], '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){4}[0-9a-fA-F]{8}')
            THEN lower(f[6]) END""",
    },
)
JUDGED_ITEM_LINES_SQL = _build_validation_sql(
    "item_csv_lines",
    {
        "product_id": _parse_integer("f[1]", "int"),
        "category_id": _parse_integer("f[2]", "bigint"),
        "category_code": "f[3]",
        "brand": "f[4]",
    },
)
LOADED_EVENTS_SQL = f"""(
    SELECT file_name[:-5] AS table_name, {EVENT} FROM {JUDGED_EVENT_LINES_SQL}
    WHERE file_name LIKE '%.csv' QUALIFY count(problem) OVER (PARTITION BY file_name) = 0)"""
LOADED_ITEMS_SQL = f"""(
    SELECT product_id, {ATTRIBUTE_COLUMNS} FROM {JUDGED_ITEM_LINES_SQL}
    WHERE file_name = 'item.csv' QUALIFY count(problem) OVER () = 0)"""
