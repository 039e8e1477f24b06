"""Small input tables that cover the edge cases the schemas allow.

All data is synthetic, including the malformed page bodies. Bars cluster around midnights, month
ends, New Year and the epoch to exercise block, bucket and partition boundaries.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barvault import schema
from barvault.functions.intervals import FIXED_INTERVALS, width_ms
from barvault.queries.common import NOW_MS
from tests.builders import DAY, MINUTE, at

SCHEMAS = {
    "stored_bars": schema.BAR_SCHEMA,
    "feed_bars": schema.DELIVERY_SCHEMA,
    "feed_batches": schema.REQUEST_SCHEMA,
    "kline_pages": schema.PAGE_SCHEMA,
    "fetch_ranges": schema.RANGE_SCHEMA,
    "series_state": schema.STATE_SCHEMA,
    "tracked_symbols": schema.SYMBOL_SCHEMA,
}

SYMBOLS = ("AAA", "aaa", "B+B =é ", "007")
BOUNDARY_TIMES_MS = (0, at("2024-03-01"), at("2024-12-30"), at("2025-01-01"), NOW_MS)
MAX_INT64 = 2**63 - 1

BAD_MEASURES = (
    "NaN",
    "1d",
    "3,5",
    "",
    None,
    "0x10",
    "1e999",
    True,
    [1],
    "Infinity",
    "1\n",
    "],[",
)
BAD_INTEGERS = ("2.0", 2.5, None, "", " 7", "+7", "7\n", 2**63, "many")
BAD_BODIES = (
    None,
    "",
    "null",
    "[null]",
    '{"code": -1}',
    "<html>\n</html>",
    "[1, 2]",
    "[[]]",
    "[]",
    " [ ]\n",
)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet and return the folder path. Tables missing from ``tables`` are empty."""
    for name, table_schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all input tables, in random order."""
    rng = random.Random(seed)
    stored_bars = _generate_stored_bars(rng)
    requests, feed = _generate_feed(rng, stored_bars)
    tables = {
        "stored_bars": stored_bars,
        "feed_batches": [request for request in requests if rng.random() < 0.9],
        "feed_bars": feed + rng.sample(feed, 200),
        "kline_pages": _generate_pages(rng, *_generate_feed(rng, stored_bars)),
        "fetch_ranges": _generate_ranges(rng, stored_bars),
        "series_state": _generate_state(rng, stored_bars),
        "tracked_symbols": [
            {"symbol": symbol}
            for symbol in ("AAA", "AAA", "B+B =é ", "007", "NEW", "NONE", "AAA ")
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_bar(
    rng: random.Random, symbol: str, interval: str, open_time: int, idle: bool = False
) -> dict:
    price = (
        5.0
        if symbol == "007"
        else round(rng.gauss(100, 1) * rng.choice([1] * 40 + [2, 0, -1]), 2) + 0.0
    )
    volume = rng.choice([0.0, -1.0, *[rng.randrange(1, 400) / 4] * 20])
    high = price + rng.choice([0, 1, 2, -3])
    close_time = open_time + rng.choice([MINUTE - 1] * 20 + [5, 2 * MINUTE - 1])
    trade_count = 0 if idle else rng.randrange(9)
    values = [
        price,
        high,
        price - 1,
        price,
        volume,
        close_time,
        volume * 100,
        trade_count,
        volume / 2,
        volume * 50,
    ]
    bar = dict(zip(schema.BAR_COLUMNS, [symbol, interval, open_time, *values]))
    return bar | {name: None for name in schema.MEASURES if rng.random() < 0.08}


def _generate_times(
    rng: random.Random, start_ms: int, count: int, step_ms: int = MINUTE
) -> list[int]:
    step_multipliers = (
        [1] * 40 + [0, 0, 2, 3] + ([9, 61, 62] if start_ms > at("2024-12-01") else [])
    )
    times, time = set(), start_ms
    for _ in range(count):
        times.add(time + rng.choice([0] * 25 + [1, step_ms // 2, step_ms - 1]))
        time += step_ms * rng.choice(step_multipliers)
    return sorted(times)


def _generate_stored_bars(rng: random.Random) -> list[dict]:
    bars = []
    for symbol in SYMBOLS:
        for boundary_ms in BOUNDARY_TIMES_MS:
            for time in _generate_times(
                rng, boundary_ms - rng.randrange(20, 90) * MINUTE, 150
            ):
                bars.append(
                    _generate_bar(
                        rng,
                        symbol,
                        "1m",
                        time,
                        idle=abs(time - boundary_ms) < 15 * MINUTE,
                    )
                )
    halt_times = range(
        at("2024-06-01") - 10 * MINUTE, at("2024-06-03") + 10 * MINUTE, MINUTE
    )
    bars += [_generate_bar(rng, "aaa", "1m", time, idle=True) for time in halt_times]
    for interval in ("1s", "5m", "1h", "1d", "1w"):
        step_ms = width_ms(interval)
        bars += [
            _generate_bar(rng, "AAA", interval, time)
            for time in _generate_times(
                rng, at("2024-12-30") - 9 * step_ms, 20, step_ms
            )
        ]
    return bars + [
        _generate_bar(rng, "AAA", interval, at("2024-12-01"))
        for interval in ("1M", "1mo")
    ]


def _generate_feed(
    rng: random.Random, stored_bars: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Generate requests and deliveries: scattered small batches, a large backlog and one heavily duplicated bar."""
    responses = [
        (
            rng.choice([*SYMBOLS, "NEW"]),
            _generate_times(
                rng,
                rng.choice(BOUNDARY_TIMES_MS) + rng.randrange(-150, 150) * MINUTE,
                size,
            ),
        )
        for size in rng.choices([0, 1, 5, 30, 60], k=70)
    ]
    responses += [
        ("NEW", _generate_times(rng, at("2024-08-01") + day * DAY, 900))
        for day in range(3)
    ]
    responses += [("AAA", [at("2025-01-01")] * 3)] * 15
    rng.shuffle(responses)

    bars_by_key = {
        (bar["symbol"], bar["interval"], bar["open_time"]): bar for bar in stored_bars
    }
    requests, feed = [], []
    for index, (symbol, times) in enumerate(responses):
        interval = "5m" if len(times) == 5 and rng.random() < 0.3 else "1m"
        first_ms, last_ms = (times[0], times[-1]) if times else (NOW_MS - DAY, NOW_MS)
        is_repair = first_ms > at("2024-12-01") and rng.random() < 0.6
        request = [
            2**40 + index,
            index // 20,
            symbol,
            interval,
            "repair" if is_repair else "backfill",
        ]
        request += [
            first_ms + rng.choice([0, 0, 1, -MINUTE, 2 * MINUTE]),
            rng.choice([None, last_ms, last_ms - 1, first_ms - DAY]),
        ]
        request += [
            (
                last_ms + rng.choice([0, MINUTE - 1, MINUTE, 3 * DAY])
                if is_repair
                else NOW_MS - index * DAY // 40
            )
        ]
        requests.append(dict(zip(schema.REQUEST_SCHEMA.names, request)))
        for pos, time in enumerate(
            rng.sample(times, len(times)) if rng.random() < 0.2 else times
        ):
            key = (symbol, interval, time)
            if key not in bars_by_key or rng.random() < 0.5:
                bars_by_key[key] = _generate_bar(rng, *key)
            feed.append({"batch_id": request[0], "pos": pos} | bars_by_key[key])
    return requests, feed


def _generate_pages(
    rng: random.Random, requests: list[dict], feed: list[dict]
) -> list[dict]:
    def encode_value(value: float | int | None) -> object:
        if value is None:
            return rng.choice(BAD_MEASURES)
        return rng.choice(
            [value, str(value)]
            if isinstance(value, int)
            else [value, f" {value} ", f"{value:e}"]
        )

    pages = []
    for request in requests:
        bars = [bar for bar in feed if bar["batch_id"] == request["batch_id"]]
        klines = [
            [*(encode_value(bar[name]) for name in schema.KLINE_SCHEMA.names), "0", {}]
            for bar in bars
        ]
        klines = [kline[: rng.choice([9, 11, 12, 12, 12, 13])] for kline in klines]
        if 0 < len(klines) < 100 and rng.random() < 0.15:
            klines[-1][rng.choice([0, 6, 8])] = rng.choice(BAD_INTEGERS)
        pages.append(
            request | {"body": json.dumps(klines, indent=rng.choice([None, 1]))}
        )

    valid_body = '[[0, "1", "1", "1", "1", "1", 59999, "1", 1]]'
    malformed_bodies = [
        valid_body[:-2],
        valid_body + valid_body,
        valid_body + "]",
        valid_body[:-1] + ",]",
        valid_body.replace('"', "'"),
        valid_body[:-1] + ",7]",
    ]
    bodies = [*BAD_BODIES, *malformed_bodies, valid_body.replace('"1"', "NaN")]
    return pages + [
        rng.choice(requests) | {"batch_id": batch_id, "body": body}
        for batch_id, body in enumerate(bodies)
    ]


def _generate_ranges(rng: random.Random, stored_bars: list[dict]) -> list[dict]:
    candidate_bars = [
        bar for bar in stored_bars if bar["number_of_trades"] or rng.random() < 0.05
    ]
    ranges = []
    for range_id, bar in enumerate(rng.choices(candidate_bars, k=400)):
        step_ms = (
            width_ms(bar["interval"]) if bar["interval"] in FIXED_INTERVALS else DAY
        )
        start_ms = bar["open_time"] + rng.choice([0, 0, 0, 1, -1])
        end_ms = start_ms + rng.choice(
            [-1, 0, step_ms - 1, step_ms, 3 * step_ms + 1, 10 * step_ms - 1]
        )
        if bar["symbol"] in ("aaa", "007") and rng.random() < 0.5:
            start_ms = rng.choice(
                [start_ms] * 5 + [0, -MAX_INT64] * (bar["symbol"] == "007")
            )
            end_ms = rng.choice(
                [
                    start_ms + 100 * step_ms,
                    start_ms + 2 * DAY,
                    *[None, MAX_INT64] * (start_ms > DAY or start_ms <= 0),
                ]
            )
        symbol = bar["symbol"] if rng.random() < 0.95 else "NONE"
        row = [
            range_id,
            symbol,
            bar["interval"],
            start_ms,
            end_ms,
            rng.choice(["repair", "backfill"]),
        ]
        ranges.append(dict(zip(schema.RANGE_SCHEMA.names, row)))
    return ranges


def _generate_state(rng: random.Random, stored_bars: list[dict]) -> list[dict]:
    times = [bar["open_time"] for bar in stored_bars if bar["symbol"] == "AAA"]
    early_2024_times = [time for time in times if DAY < time < at("2024-04-01")]
    rows = [
        (
            "AAA",
            "1m",
            at("2025-01-01") + 1,
            rng.choice(early_2024_times),
            5,
            10,
            NOW_MS + DAY,
            6,
        ),
        ("B+B =é ", "1m", at("2024-03-01") + 1, None, None, None, None, None),
        ("007", "1m", 0, 0, 1, 2, 3, 4),
        ("AAA", "1h", 7, 8, 9, 10, 11, 12),
        ("GONE", "1m", None, 1, None, 2, 3, None),
    ]
    return [dict(zip(schema.STATE_SCHEMA.names, row)) for row in rows]
