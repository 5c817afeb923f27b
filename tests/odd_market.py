"""Small market tables that cover edge cases. All data is synthetic, including corrupted text."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.schemas import LOG_KINDS

SYMBOLS = [
    "/KZQ:XAURA",
    "/kzq:XAURA",
    " A:XAURA",
    'B "x", y:XAURA',
    "Ø株😀:V",
    "￮:V",
    "NA",
    "",
]

# Sessions starting at these times cross midnight, the training cutoff and the daylight saving gap.
START_TIMES = [
    datetime(2025, 3, 3, 23, 48),
    datetime(2025, 3, 5, 23, 48),
    datetime(2025, 3, 9, 1, 50),
]

PRICES = [None, 0.0, -1.5, 99.75, 100.0, 100.0, 100.25, 100.5, 101.0, 100.01]
SIZES = [None, 0.0, 0.125, 1.0, 1.0, 2.0, 5.0, 7.5, 24.0, 49.0, 600.0, -2.0]
SIDES = ["BUY", "BUY", "BUY", "SELL", "SELL", "UNKNOWN", "buy"]
STEPS_MICROS = [
    0,
    0,
    1,
    100_000,
    100_001,
    999_999,
    10**6,
    7 * 10**6,
    20 * 10**6,
    60 * 10**6,
]
EDGE_CASE_NUMBERS = "null|NaN|∞|1e999| 7 |+.5|5.|1E+1|1d|0x1p3|a=3|\t2|-|e".split("|")
EDGE_CASE_QUOTE_DUMPS = [
    None,
    "null",
    "",
    "Quote {Bid=100,25, BidSize=3, Ask=100,5, AskSize=1, Id=6 }",
    "Quote {Bid=100, BidSize=3, Ask=101, AskSize=1,5, Id=6 }",
    "Quote {Bid=100, BidSize=3, Ask=101, AskSize=1 }",
    "Quote {Bid=100, Ask=101, BidSize=3, AskSize=1, Id=1 }",
    "Quote {Bid=, BidSize=3, Ask=101, AskSize=1} | LastBid=9,BidSize=1,\tAsk=10,AskSize=2",
    "x" * 20_000 + " Bid=1, BidSize=2, Ask=3, AskSize=4",
]
FEED_NUMBERS = [
    *PRICES,
    *SIZES,
    math.nan,
    math.inf,
    -math.inf,
    1e-7,
    12345678.5,
    1e17,
    0.1 + 0.2,
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["utc_now", "converted_at", "mtime", "mtime_after"], _TIMESTAMP_TYPE
    ),
    **dict.fromkeys(["price", "size", "min_trade_size"], pa.float64()),
}


def _write(folder: Path, name: str, rows: list[dict], rng: random.Random) -> None:
    rng.shuffle(rows)
    columns = {
        key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
        for key in rows[0]
    }
    pq.write_table(pa.table(columns), folder / f"{name}.parquet", row_group_size=500)


def _generate_timestamps(
    rng: random.Random, start: datetime, count: int
) -> list[datetime]:
    """Generate timestamps with ties, boundary intervals, and rare gaps and out-of-order values."""
    times = [start + timedelta(seconds=rng.choice([0, 0, 30, 300]))]
    for _ in range(count - 1):
        outlier_step = rng.choice([-90, 120, 121, 300, 301]) * 10**6
        step = outlier_step if rng.random() < 0.02 else rng.choice(STEPS_MICROS)
        times.append(times[-1] + timedelta(microseconds=step))
    return times


def _generate_quote_dump(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_QUOTE_DUMPS)
    prices = ["100", "100.25", "100.5", "103"]
    sizes = ["0", "0", "1", "4", "2.5"]
    pools = (prices, sizes, prices, sizes)
    values = [
        rng.choice(EDGE_CASE_NUMBERS if rng.random() < 0.05 else pool) for pool in pools
    ]
    return "Quote {{Bid={}, BidSize={}, Ask={}, AskSize={}, Id=1 }}".format(*values)


def _generate_lake_tables(rng: random.Random) -> dict[str, list[dict]]:
    tables = {"ticks": [], "quotes": [], "session_events": [], "lake_files": []}
    sessions = [(symbol, start) for symbol in SYMBOLS for start in START_TIMES]
    for index, (symbol, start) in enumerate(sessions + sessions[:6] * 2):
        stem = f"mdlog__K{index}__{start:%Y%m%d_%H%M%S}"
        file_names = {kind.table: f"{stem}__{kind.name}.csv" for kind in LOG_KINDS}
        if index == 7:
            file_names["ticks"] = "renamed by hand.csv"
        # Introduce skew: one timestamp in one session has far more ticks than any other.
        times = _generate_timestamps(rng, start, 130) + [start] * (
            150 if index == 0 else 0
        )
        for seq, time in enumerate(times):
            trade = dict(
                price=rng.choice(PRICES), size=rng.choice(SIZES), side=rng.choice(SIDES)
            )
            if symbol == "NA":
                trade |= {"price": None, "size": None}
            if symbol == " A:XAURA":
                trade |= {"side": "UNKNOWN"}
            lineage = {"source_file": file_names["ticks"], "seq": 3 * seq - 5}
            tables["ticks"].append(
                {"utc_now": time, "symbol": symbol, **trade, **lineage}
            )
        quote_symbol = "only quoted" if symbol == "" else symbol
        for seq, time in enumerate(_generate_timestamps(rng, start, 90), start=1):
            quote = {
                "utc_now": time,
                "symbol": quote_symbol,
                "quote_dump": _generate_quote_dump(rng),
            }
            tables["quotes"].append(
                {**quote, "source_file": file_names["quotes"], "seq": seq}
            )
        for seq, event in enumerate(["SETTINGS_UPDATED", "INIT"][: index % 3], start=1):
            event_row = {
                "utc_now": start,
                "event": event,
                "details": rng.choice([None, 'a "b"']),
            }
            lineage = {"source_file": file_names["session_events"], "seq": seq}
            tables["session_events"].append(event_row | lineage)
        for name in file_names.values():
            if index < 3 or rng.random() < 0.9:
                converted_at = datetime(2025, 3, rng.choice([3, 4, 6, 7, 9]), 16, 2)
                tables["lake_files"].append(
                    {"source_file": name, "converted_at": converted_at}
                )
    return tables


def _generate_log_line(rng: random.Random, kind: str, time: datetime) -> str:
    def escape_field(text: str | None) -> str:
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    if kind == "ticks_simple":
        pool = ["1", "2.5", "100.25", "NA", "", '"3"', *EDGE_CASE_NUMBERS]
        numbers = [rng.choice(pool), rng.choice(pool)]
        fields = [
            escape_field(rng.choice(SYMBOLS)),
            *numbers,
            rng.choice([*SIDES, "", '""']),
        ]
    elif kind == "quotes":
        fields = [
            escape_field(rng.choice(SYMBOLS)),
            escape_field(_generate_quote_dump(rng)),
        ]
    else:
        fields = [
            rng.choice(["INIT", " odd "]),
            escape_field(rng.choice([None, '"', "a,b", "\\", "#"])),
        ]
    return ",".join([f"{time:%Y-%m-%dT%H:%M:%S.%f}9Z", *fields])


_LOG_CORRUPTIONS = [
    lambda lines: [],
    lambda lines: lines[:1],
    lambda lines: [lines[0].rstrip()],
    lambda lines: ["utc_now,old\n", *lines[1:]],
    lambda lines: [*lines, lines[1].rstrip()],
    lambda lines: [*lines, lines[1].rstrip() + "\r"],
    lambda lines: [*lines, "\r\n", lines[0]],
    lambda lines: [*lines[:3], lines[3][:29] + '"open,1,2,BUY\n', *lines[3:]],
    lambda lines: [*lines, lines[1].rstrip() + lines[2], lines[1][:29] + 'a"b,c\n'],
    lambda lines: [*lines, "2025-02-29" + lines[1][10:], lines[1][:26] + lines[1][27:]],
    lambda lines: [*lines, lines[1][:11] + "24:00:00.0000000" + lines[1][27:]],
]


def _generate_log_tables(rng: random.Random) -> dict[str, list[dict]]:
    files, all_lines = [], []
    for index in range(90):
        kind = LOG_KINDS[index % 3]
        key = rng.choice(["_A_B", "a__b_", " x, y", "Ø+%20[1]"])
        name = f"mdlog__{key}{index}__20250309_99{index:04}__{kind.name}.csv"
        if index < 9:
            name = f"mdlog__K{index // 3}__{START_TIMES[index // 3]:%Y%m%d_%H%M%S}__{kind.name}.csv"
        elif index > 85:
            name = [f"x{name}", f"{name}.tmp", name.upper(), name.replace("_99", "_9")][
                index - 86
            ]
        line_end = rng.choice(["\n", "\r\n"])
        lines = [rng.choice(["", "\N{BYTE ORDER MARK}"]) + kind.header + line_end]
        lines += [
            _generate_log_line(rng, kind.name, time) + line_end
            for time in _generate_timestamps(rng, START_TIMES[2], 12)
        ]
        if index == 9:
            sizes = ["7"] * 1000 + ["NA", "7.5", "", "8"]
            lines[1:] = [
                f"2025-03-09T02:30:00.0000000Z,NA,1.5,{size},BUY\n" for size in sizes
            ]
        elif 10 <= index < 10 + 3 * len(_LOG_CORRUPTIONS):
            lines = _LOG_CORRUPTIONS[(index - 10) // 3](lines)
        idle_seconds = (
            86400 if index < 45 else rng.choice([-60, 5399, 5400, 20_000, 27_000])
        )
        mtime = datetime(2025, 3, 9, 12) - timedelta(seconds=idle_seconds)
        mtime_choices = [mtime] * 4 + [None, mtime + timedelta(hours=1)]
        mtime_after = mtime if index < 45 else rng.choice(mtime_choices)
        length = len("".join(lines).encode())
        files.append(
            {
                "file_name": name,
                "length": length,
                "mtime": mtime,
                "mtime_after": mtime_after,
            }
        )
        all_lines += [
            dict(file_name=name, line_no=i, line=line) for i, line in enumerate(lines)
        ]
    return {"log_files": files, "log_lines": all_lines}


def _generate_feed_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_timestamp(max_minutes: int) -> datetime:
        minutes = rng.randrange(0, max_minutes, 20)
        return START_TIMES[2] + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 999_999])
        )

    def generate_common_fields() -> dict:
        symbol = rng.choice([*SYMBOLS, None, "a\r\nb"])
        return {
            "logger_id": rng.randrange(5),
            "utc_now": generate_timestamp(400),
            "symbol": symbol,
        }

    def generate_quote() -> dict | None:
        values = {
            name: rng.choice(FEED_NUMBERS)
            for name in ("bid", "bid_size", "ask", "ask_size")
        }
        return (
            None
            if rng.random() < 0.1
            else values | {"quote_no": rng.choice([None, 7, 2**62])}
        )

    settings = [
        {
            "change_id": change_id,
            "logger_id": rng.randrange(4),
            "utc_now": generate_timestamp(200),
            "event": rng.choice(["INIT", "SETTINGS_UPDATED"]),
            "details": rng.choice([None, "", ' a,"b"\r\n\\ ', "NA", "#"]),
            "instrument": rng.choice(
                [*SYMBOLS, None, " \t", "a\\b\x01=%41", "007", "..", "Ø株"]
            ),
            "enable_logging": rng.random() < 0.85,
            "log_quotes": rng.random() < 0.8,
            "file_prefix": rng.choice(["mdlog", "mdlog", None, " ", "desk/2", "_x"]),
            "min_trade_size": rng.choice([0.0, 0.0, 2.0, -1.0]),
        }
        for change_id in range(32)
    ]
    trades = [
        generate_common_fields()
        | {"price": rng.choice(FEED_NUMBERS), "size": rng.choice(FEED_NUMBERS[:-3])}
        | {"aggressor": rng.choice(["Buy", "Sell", "buy", "None", None])}
        for _ in range(600)
    ]
    quotes = [
        generate_common_fields() | {"quote": generate_quote()} for _ in range(400)
    ]
    return {
        "logger_settings": settings,
        "trade_feed": trades + trades[:30],
        "quote_feed": quotes + quotes[:30],
    }


def write_edge_case_market(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for name, rows in (
        _generate_lake_tables(rng)
        | _generate_log_tables(rng)
        | _generate_feed_tables(rng)
    ).items():
        _write(folder, name, rows, rng)
