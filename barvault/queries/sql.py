"""DuckDB SQL fragments used to build the ``*_SQL`` reference queries.

The queries favour verifiable correctness over performance and share no logic with the Spark code.
"""

VALUE_COLUMNS = (
    "open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades, "
    "taker_buy_base_asset_volume, taker_buy_quote_asset_volume"
)
KEY_COLUMNS = 'symbol, "interval", open_time'
BAR = f"{KEY_COLUMNS}, {VALUE_COLUMNS}"
YEAR = "year(epoch_ms(open_time))::INTEGER"

DERIVED = ("5m", "10m", "30m", "1h", "1d", "1w", "1mo", "1yr")
IS_BASE = "\"interval\" = '1m'"
IS_TRACKED = f"{IS_BASE} AND symbol IN (SELECT symbol FROM tracked_symbols)"
STORED_BASE = f"(SELECT * FROM stored_bars WHERE {IS_BASE})"
FEED_BASE = f"(SELECT * FROM feed_bars WHERE {IS_BASE})"

# Lookup table of fixed-width intervals and their widths in milliseconds.
INTERVAL_WIDTHS = """(
    SELECT label AS "interval", seconds * 1000::BIGINT AS step FROM (VALUES
        ('1s', 1), ('1m', 60), ('3m', 180), ('5m', 300), ('10m', 600), ('15m', 900), ('30m', 1800),
        ('1h', 3600), ('2h', 7200), ('4h', 14400), ('6h', 21600), ('8h', 28800), ('12h', 43200),
        ('1d', 86400), ('3d', 259200), ('1w', 604800)) AS widths(label, seconds))"""

# Index of each field in a kline, 1-based to match SQL list indexing.
FIELD_POSITIONS = {
    name: index
    for index, name in enumerate(["open_time", *VALUE_COLUMNS.split(", ")], 1)
}
INTEGER_COLUMNS = ("open_time", "close_time", "number_of_trades")
MEASURE_COLUMNS = tuple(name for name in FIELD_POSITIONS if name not in INTEGER_COLUMNS)


def floor_to(value: str, width: int | str) -> str:
    """Build an expression that rounds ``value`` down to a multiple of ``width``."""
    return f"(({value}) - (({value}) % {width} + {width}) % {width})"


def bucket(interval: str) -> str:
    """Build an expression for the start of the bucket containing ``open_time``."""
    interval_minutes = {"5m": 5, "10m": 10, "30m": 30}
    if interval in interval_minutes:
        return floor_to("open_time", interval_minutes[interval] * 60_000)
    unit = {"1h": "hour", "1d": "day", "1w": "week", "1mo": "month", "1yr": "year"}[
        interval
    ]
    return f"epoch_ms(date_trunc('{unit}', epoch_ms(open_time)))"


def assign_buckets(bars: str, intervals: tuple[str, ...] = DERIVED) -> str:
    """Build a subquery with one row per base bar and interval, adding ``target`` and ``bucket`` columns."""
    base_bars = f"{bars} WHERE {IS_BASE}"
    selects = [
        f"SELECT *, '{name}' AS target, {bucket(name)} AS bucket FROM {base_bars}"
        for name in intervals
    ]
    return f"({' UNION ALL '.join(selects)})"


def bucket_totals(bars: str, intervals: tuple[str, ...] = DERIVED) -> str:
    """Build a subquery that aggregates base bars by bucket, including buckets with missing prices."""
    return f"""(
        SELECT symbol, target AS "interval", bucket AS open_time,
            arg_min(b.open, b.open_time) FILTER (b.open IS NOT NULL) AS open,
            max(high) AS high, min(low) AS low,
            arg_max(b.close, b.open_time) FILTER (b.close IS NOT NULL) AS close,
            coalesce(sum(volume), 0) AS volume, max(close_time) AS close_time,
            coalesce(sum(quote_asset_volume), 0) AS quote_asset_volume,
            sum(number_of_trades)::BIGINT AS number_of_trades,
            coalesce(sum(taker_buy_base_asset_volume), 0) AS taker_buy_base_asset_volume,
            coalesce(sum(taker_buy_quote_asset_volume), 0) AS taker_buy_quote_asset_volume
        FROM {assign_buckets(bars, intervals)} AS b GROUP BY symbol, target, bucket)"""


def derived_bars(bars: str, intervals: tuple[str, ...] = DERIVED) -> str:
    """Build a subquery for the bucket aggregates that have all four OHLC prices."""
    return f"(SELECT * FROM {bucket_totals(bars, intervals)} WHERE open + high + low + close IS NOT NULL)"


def affected_bucket_keys(changed_bars: str) -> str:
    """Build a subquery for the keys of derived buckets that contain a base bar from ``changed_bars``."""
    return f'(SELECT symbol, target AS "interval", bucket AS open_time FROM {assign_buckets(changed_bars)})'


def refreshed_bars(bars: str, changed_bars: str) -> str:
    """Build a subquery that recomputes derived bars from ``bars`` for buckets affected by ``changed_bars``."""
    return f"(SELECT * FROM {derived_bars(bars)} SEMI JOIN {affected_bucket_keys(changed_bars)} USING ({KEY_COLUMNS}))"


def latest_deliveries(feed: str) -> str:
    """Build a subquery that deduplicates ``feed``, keeping the latest delivery for each key."""
    return f"(SELECT * FROM {feed} QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id DESC, pos DESC) = 1)"


def upsert(stored: str, incoming: str) -> str:
    """Build a subquery for the result of upserting ``incoming`` into ``stored`` by bar key."""
    return f"(SELECT {BAR} FROM {incoming} UNION ALL SELECT {BAR} FROM {stored} ANTI JOIN {incoming} USING ({KEY_COLUMNS}))"


def minute_gaps(bar_keys: str) -> str:
    """Build a subquery for the gaps between each symbol's distinct base bar open times."""
    return f"""(
        SELECT symbol, open_time + 60000 AS gap_start,
            lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS gap_end
        FROM (SELECT DISTINCT symbol, open_time FROM {bar_keys} WHERE {IS_BASE})
        QUALIFY gap_end > gap_start)"""


def first_gaps(ranges: str, bars: str) -> str:
    """Build a subquery that returns ``(id, gap_start)`` for the first gap in each range.

    ``ranges`` must have the columns ``(id, symbol, interval, step, start_ms, end_ms)``.
    """
    return f"""(
        SELECT id, CASE WHEN min(open_time) = start_ms
            THEN min(open_time) FILTER (successor IS NULL OR successor - open_time > step) + step
            ELSE start_ms END AS gap_start
        FROM (
            SELECT id, step, start_ms, open_time, lead(open_time) OVER (PARTITION BY id ORDER BY open_time) AS successor
            FROM {ranges} AS r LEFT JOIN {bars} AS b
                ON r.symbol = b.symbol AND r."interval" = b."interval" AND open_time BETWEEN start_ms AND end_ms)
        GROUP BY id, step, start_ms)"""


def resume_points(bars: str, now_ms: int, state: str = "series_state") -> str:
    """Build a subquery for the backfill resume point of each tracked symbol."""
    return f"""(
        WITH searches AS (
            SELECT symbol AS id, symbol, '1m' AS "interval", 60000 AS step, {now_ms} AS end_ms,
                coalesce(backfill_cursor_ms, 0) AS cursor_ms, coalesce(first_open_time_ms, cursor_ms) AS start_ms
            FROM (SELECT DISTINCT symbol FROM tracked_symbols)
            LEFT JOIN (SELECT * FROM {state} WHERE {IS_BASE}) USING (symbol))
        SELECT symbol, cursor_ms, CASE WHEN cursor_ms <> 0 THEN gap_start END AS gap_ms,
            CASE WHEN cursor_ms <> 0 THEN least(cursor_ms, gap_start) ELSE 0 END AS resume_ms
        FROM searches JOIN {first_gaps("searches", bars)} USING (id))"""


def merged_state(now_ms: int) -> str:
    """Build a subquery that merges the time coverage of ``feed_bars`` into ``series_state``."""
    return f"""(
        SELECT symbol, "interval", backfill_cursor_ms, least(s.first_open_time_ms, oldest) AS first_open_time_ms,
            last_repaired_through_ms, coalesce(last_rows, s.last_rows_written) AS last_rows_written,
            CASE WHEN newest IS NULL THEN s.latest_open_time_ms
                ELSE greatest(coalesce(s.latest_open_time_ms, 0), newest) END AS latest_open_time_ms,
            CASE WHEN newest IS NULL THEN s.updated_at_ms ELSE {now_ms} END AS updated_at_ms
        FROM series_state AS s FULL JOIN (
            SELECT symbol, "interval", min(open_time) AS oldest, max(open_time) AS newest,
                count(DISTINCT pos) FILTER (batch_id = last_batch) AS last_rows
            FROM (SELECT *, max(batch_id) OVER (PARTITION BY symbol, "interval") AS last_batch FROM feed_bars)
            GROUP BY ALL) USING (symbol, "interval"))"""


def integer(text: str) -> str:
    """Build an expression that casts a kline field to a 64-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def cast_measure(text: str) -> str:
    """Build an expression that casts a kline field to a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_HAS_INVALID_INTEGER = " OR ".join(
    f"({integer(f'k[{FIELD_POSITIONS[name]}]')}) IS NULL" for name in INTEGER_COLUMNS
)

# Each page with its parsed klines and validation result. DuckDB accepts trailing commas and
# unquoted NaN, which are invalid JSON, so they are rejected explicitly.
CHECKED_PAGES = rf"""(
    SELECT *, CASE WHEN klines IS NULL THEN 'malformed' WHEN len(klines) = 0 THEN 'empty'
        WHEN len(list_filter(klines, lambda k: {_HAS_INVALID_INTEGER})) > 0 THEN 'bad_integer' ELSE 'ok' END AS verdict
    FROM (
        SELECT *, CASE WHEN json_type(document) = 'ARRAY'
                AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'ARRAY')) = 0
            THEN list_transform(json_extract(document, '$[*]'), lambda k: json_extract_string(k, '$[*]')) END AS klines
        FROM (
            SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*\]|nan|inf') THEN body END AS document
            FROM kline_pages)))"""

PAGE_KLINES = f"""(
    SELECT batch_id, run_id, symbol, "interval", unnest(range(len(klines))) AS pos, unnest(klines) AS kline
    FROM {CHECKED_PAGES} WHERE verdict = 'ok')"""

_TYPED_FIELDS = ", ".join(
    f"{(integer if name in INTEGER_COLUMNS else cast_measure)(f'kline[{index}]')} AS {name}"
    for name, index in FIELD_POSITIONS.items()
)

PAGE_BARS = f'(SELECT batch_id, run_id, pos, symbol, "interval", {_TYPED_FIELDS} FROM {PAGE_KLINES})'

TRACKED_PAGE_BARS = latest_deliveries(f"(SELECT * FROM {PAGE_BARS} WHERE {IS_TRACKED})")

TRACKED_FEED_BARS = latest_deliveries(f"(SELECT * FROM feed_bars WHERE {IS_TRACKED})")

ALL_KEYS = f"(SELECT {KEY_COLUMNS} FROM stored_bars UNION ALL SELECT {KEY_COLUMNS} FROM feed_bars)"

ALL_VERSIONS = f"""(
    SELECT batch_id, pos, {BAR} FROM feed_bars UNION ALL SELECT NULL, NULL, {BAR} FROM stored_bars)"""

# Stored base bars with the log return relative to the bar exactly one minute earlier.
WITH_RETURNS = f"""(
    SELECT b.*, CASE WHEN b.close > 0 AND e.close > 0 THEN ln(b.close / e.close) END AS log_return
    FROM {STORED_BASE} AS b LEFT JOIN {STORED_BASE} AS e
        ON e.symbol = b.symbol AND e.open_time = b.open_time - 60000)"""
