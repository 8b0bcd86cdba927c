"""A small synthetic test dataset consisting mostly of edge cases."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tickloom import schemas
from tickloom.queries.dataset import AS_OF
from tickloom.schemas import TableSpec

SYMBOLS = ["HOT"] * 6 + [
    "AAA",
    "aaa",
    "AAA ",
    "ÅÅÅ",
    "Ａ",
    "📈" * 10,
    'a,"b"\r\n',
    "",
    "a/b=c",
    "ELEVENCHARS",
]
# Price sequences with a z-score of exactly 2, equidistant extremes, and means and changes that are rounding ties.
PRICE_SEQUENCES = [
    [10.1, *[10.2] * 7, 10.3],
    [0.3, *[0.2] * 9, 0.1],
    [211.1, *[211.2] * 9, 211.3],
    [*[100.0] * 5, 106.0],
    [1.0, 1.01],
    [200.0, 200.01],
    [80.0, 79.98],
    [2.675],
    [0.1] * 7,
    [1.00005, 1.0001, 1.00015],
    [9999.99, *[10000.0] * 7, 10000.01],
    [99999999.99, 99999999.995],
    [*[50.0] * 6, 9999999999.99],
    [0.0, 5.0],
    [-0.0, -1.005, 3.0],
    [None, None],
    [math.nan, 7.0, math.inf, 8.0, -math.inf],
]
VOLUMES = [None, 0, 1, 2, 100, 12_345, 3_000_000_000]
DECIMAL_AMOUNTS = [
    None,
    "0.00",
    "-1.25",
    "0.05",
    "10.00",
    "10.10",
    "99.95",
    "100.00",
    "101.00",
    "99999999.99",
]
THRESHOLD_STRINGS = [
    None,
    "",
    "10.2",
    " 100 ",
    "+0.2",
    "-1",
    "0",
    "-0",
    "200.005",
    "1e3",
    "$120",
    "12,50",
    "NaN",
    "5.",
    "211.2000000",
]
NUMERIC_STRINGS = [
    *["10.005", "200", "200.01", " 79.98 ", "+80", "0", "-3"] * 6,
    "123456789.5",
    "",
    "1e3",
    "NaN",
    ".5",
    None,
]
VOLUME_STRINGS = [
    *["100", " 7 ", "0", "3000000000"] * 6,
    "1.0",
    "9223372036854775808",
    None,
]
# Synthetic payloads that are deliberately malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{",
    b"null",
    b"[1]",
    b'"ping"',
    b"{}",
    b'{"symbol": "A\xc3(A"}',
    b'{"symbol": "A"} x',
]
# Timestamps at and around every lookback and retention boundary, and in a daylight-saving gap.
BOUNDARY_TIMES = [
    *(
        AS_OF - timedelta(hours=hours)
        for hours in (0, 1, 15, 24, 39, 7 * 24, 30 * 24, 30 * 24 + 15, 33 * 24)
    ),
    datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
]
BOUNDARY_MINUTES = [
    boundary + timedelta(minutes=offset)
    for boundary in BOUNDARY_TIMES
    for offset in range(-3, 3)
]


def build(seed: int = 7) -> dict[TableSpec, list[dict]]:
    rng = random.Random(seed)
    ticks = _generate_ticks(rng, BOUNDARY_MINUTES, runs=150)
    analytics = _generate_windows(
        rng,
        500,
        avg_price=DECIMAL_AMOUNTS,
        max_price=DECIMAL_AMOUNTS,
        min_price=DECIMAL_AMOUNTS,
        avg_volume=VOLUMES,
    )
    for row in analytics:
        row["price_stddev"] = rng.choice([None, "0.0000", "0.1010", "2.5000"])
    scores = [None, "20.25", "20.35", "21.00", "0.04"]
    anomaly_types = [None, "", "Price spike", "x" * 51]
    prediction_choices = {
        "symbol": [None, *SYMBOLS],
        "event_time": [None, *BOUNDARY_MINUTES],
        "predicted_price": [None, math.nan, 9, 101],
    }
    return {
        schemas.RAW_TICKS: ticks,
        schemas.MESSAGES: _add_duplicates(rng, _generate_messages(rng, ticks)),
        schemas.VENDOR_QUOTES: _add_duplicates(rng, _generate_quotes(rng)),
        schemas.VENDOR_BARS: _add_duplicates(rng, _generate_downloads(rng)),
        schemas.ANALYTICS: analytics,
        schemas.ANOMALIES: _generate_windows(
            rng,
            400,
            price_z_score=[None, "2.5"],
            anomaly_score=scores,
            anomaly_type=anomaly_types,
        ),
        schemas.DAILY_SUMMARY: _generate_bars(rng),
        schemas.PREDICTIONS: _generate_rows(rng, 300, **prediction_choices),
        **_generate_app_tables(rng),
    }


def write(folder: Path, tables: dict[TableSpec, list[dict]]) -> str:
    for spec, rows in tables.items():
        pq.write_table(
            create_arrow_table(spec.ddl, rows), folder / f"{spec.name}.parquet"
        )
    return str(folder)


def _generate_rows(rng: random.Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(count)
    ]


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.sample(rows, len(rows) // 25)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_ticks(
    rng: random.Random, minutes: list[datetime], runs: int
) -> list[dict]:
    ticks = []
    for sequence in _generate_rows(
        rng, runs, symbol=SYMBOLS, minute=minutes, prices=PRICE_SEQUENCES
    ):
        offsets = sorted(
            rng.sample(
                [*range(0, 60_000_000, 2_500_000), 1, 59_999_999],
                len(sequence["prices"]),
            )
        )
        for offset, price in zip(offsets, sequence["prices"], strict=True):
            (extra_fields,) = _generate_rows(
                rng,
                1,
                volume=VOLUMES,
                bid=[None, 1e-7, 9.5],
                ask=[None, 1e22, 0.1 + 0.2],
            )
            event_time = sequence["minute"] + timedelta(microseconds=offset)
            ticks.append(
                {
                    "symbol": sequence["symbol"],
                    "event_time": event_time,
                    "price": price,
                    **extra_fields,
                }
            )
    return _deduplicate(ticks, "symbol", "event_time")


def _generate_messages(rng: random.Random, existing_ticks: list[dict]) -> list[dict]:
    new_ticks = _generate_ticks(rng, BOUNDARY_MINUTES[:30], runs=100)
    corrections = [
        {**tick, "price": 10.25} for tick in rng.sample(new_ticks + existing_ticks, 60)
    ]
    messages = []
    for tick in new_ticks + corrections + rng.sample(existing_ticks, 30):
        tz = rng.choice([UTC] * 9 + [timezone(timedelta(hours=5, minutes=30))])
        body = {
            "symbol": tick["symbol"],
            "timestamp": tick["event_time"]
            .astimezone(tz)
            .isoformat()
            .removesuffix("+00:00"),
            **{name: tick[name] for name in ("price", "volume", "bid", "ask")},
        }
        if tick["price"] is not None and not math.isfinite(tick["price"]):
            body["price"] = "n/a"
        body.update(
            rng.choice(
                [{}] * 40
                + [
                    {"volume": 1.5},
                    {"symbol": 7},
                    {"timestamp": "2024"},
                    {"more": {"price": 1}},
                ]
            )
        )
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.03
            else json.dumps(body).encode()
        )
        delay = timedelta(seconds=rng.choice([0.25] * 12 + [-1, 60, 61, 3600, 86_400]))
        messages.append(
            {
                "arrived_at": max(
                    tick["event_time"] + delay, AS_OF - timedelta(days=2)
                ),
                "payload": payload,
            }
        )
    messages.sort(key=lambda message: message["arrived_at"])
    return [
        {"seq": 5_000_000_000 + 3 * index, **message}
        for index, message in enumerate(messages)
    ]


def _generate_quotes(rng: random.Random) -> list[dict]:
    quotes = _generate_rows(rng, 120, symbol=SYMBOLS, fetched_at=BOUNDARY_MINUTES[:18])
    fields = {
        "05. price": NUMERIC_STRINGS,
        "06. volume": VOLUME_STRINGS,
        "08. bid price": ["1.5"],
        "09. ask price": ["2"] * 9 + [2],
    }
    for fetch_id, quote in enumerate(quotes):
        body = json.dumps(
            {"01. symbol": "OTHER", **_generate_rows(rng, 1, **fields)[0]}
        )
        quote.update(
            fetch_id=fetch_id,
            response=rng.choice([body] * 20 + [body[:30], None, "", "{}", "<html>"]),
        )
    return quotes


def _generate_downloads(rng: random.Random) -> list[dict]:
    days = [
        str(date(2024, 3, 15) - timedelta(days=days_ago)) for days_ago in range(20)
    ] + ["2024-02-30", "2024-3-1", "03/01/2024"]
    intervals = ["daily"] * 4 + ["weekly"] * 2 + ["monthly", "Daily"]
    rows = []
    downloads = _generate_rows(
        rng, 49, symbol=SYMBOLS, bar_interval=intervals, fetched_at=BOUNDARY_TIMES[2:5]
    )
    downloads.append(
        {"symbol": "ELEVENCHARS", "bar_interval": "daily", "fetched_at": AS_OF}
    )
    for download_id, download in enumerate(downloads):
        download["download_id"] = download_id
        if download_id % 10 == 0:
            rows.append(download)
            continue
        for day in rng.sample(days, 10):
            ohlcv = [*rng.choices(NUMERIC_STRINGS, k=4), rng.choice(VOLUME_STRINGS)]
            rows.append(
                {
                    **download,
                    "bar_date": day,
                    "bar_values": rng.choice(
                        [ohlcv] * 20 + [ohlcv[:4], ohlcv * 2, None]
                    ),
                }
            )
    return rows


def _generate_windows(rng: random.Random, count: int, **metrics: list) -> list[dict]:
    rows = _deduplicate(
        _generate_rows(
            rng, count, window_start=BOUNDARY_MINUTES, symbol=SYMBOLS, **metrics
        ),
        "window_start",
        "symbol",
    )
    rows.append({"window_start": AS_OF, "symbol": "NEWCOMER"})
    return [
        {**row, "window_end": row["window_start"] + timedelta(minutes=1)}
        for row in rows
    ]


def _generate_bars(rng: random.Random) -> list[dict]:
    days = [date(2024, 3, 14) - timedelta(days=days_ago) for days_ago in range(45)]
    market_returns = {day: rng.gauss(0, 2) for day in days}
    prices = dict.fromkeys(
        ("open_price", "close_price", "high_price", "low_price"), DECIMAL_AMOUNTS
    )
    bars = [{"trade_date": days[3], "symbol": "ONCE", "price_change_pct": "1.00"}]
    for index, symbol in enumerate(["FLAT", *dict.fromkeys(SYMBOLS)]):
        for day in rng.sample(days, 40):
            change = (
                0.25
                if symbol == "FLAT"
                else market_returns[day] + rng.gauss(0, index / 8)
            )
            changes = [f"{change:.2f}"] * 20 + [None]
            bars += _generate_rows(
                rng,
                1,
                trade_date=[day],
                symbol=[symbol],
                **prices,
                volume=VOLUMES,
                price_change_pct=changes,
            )
    return bars


def _generate_app_tables(rng: random.Random) -> dict[TableSpec, list[dict]]:
    # All names and email addresses are fictitious.
    emails = [f"user{index}@example.com" for index in range(30)] + [
        "USER1@example.com",
        "x" * 256,
    ]
    parent_ids = [None, 999, *[1] * 10, *range(20)]
    tables = {
        schemas.USERS: _generate_rows(
            rng,
            20,
            email=emails,
            full_name=["", " Kim ", "é" * 255, *["Sam"] * 6, "é" * 256],
        ),
        schemas.PREFERENCES: _generate_rows(
            rng,
            150,
            user_id=parent_ids,
            symbol=SYMBOLS,
            alert_price_above=THRESHOLD_STRINGS,
            alert_price_below=THRESHOLD_STRINGS,
        ),
        schemas.WATCHLISTS: _generate_rows(
            rng,
            25,
            user_id=parent_ids,
            list_name=["Main"] * 8 + ["📈" * 255, "x" * 256],
        ),
        schemas.WATCHLIST_ITEMS: _generate_rows(
            rng,
            200,
            watchlist_id=parent_ids,
            symbol=[*SYMBOLS, "FLAT", "ONCE", "UNKNOWN"],
        ),
    }
    return {
        spec: [{"id": row_id, **row} for row_id, row in enumerate(rows)]
        for spec, rows in tables.items()
    }
