"""Small market datasets for tests. All symbols, prices and malformed lines are synthetic."""

import datetime as dt
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.schemas import BAR_COLUMNS, TABLE_SCHEMAS

HEADER = ",".join(BAR_COLUMNS)
BAD_LINE = "B,2024-01-03,1,1,1,n/a,10"
HOT = "HOT"
EDGE_CASE_SYMBOLS = [
    "007",
    "hot",
    "HOT ",
    "",
    "^A=B",
    "É/È:%41",
    "it's",
    'a,"b"\\',
    "two\r\nlines",
    "_X",
]


def weekdays(count: int, start: dt.date = dt.date(2024, 1, 2)) -> list[dt.date]:
    days = (start + dt.timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count]


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_bar_series(
    symbol: str | None, closes: Sequence, volumes: Sequence | None = None
) -> list[tuple]:
    """Build bars on consecutive weekdays, with open, high and low equal to the close."""
    closes = [None if close is None else float(close) for close in closes]
    daily_values = zip(
        weekdays(len(closes)), closes, volumes or [100] * len(closes), strict=True
    )
    return [
        (symbol, day, close, close, close, close, volume)
        for day, close, volume in daily_values
    ]


def write_landing_files(root: Path, files: dict[str, list[str]]) -> str:
    """Write CSV files. Each entry is a full CSV line or a symbol to expand into a default bar."""
    for name, lines in files.items():
        csv_lines = (
            line if "," in line else f"{line},2024-01-02,1,1,1,1,10" for line in lines
        )
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\n".join([HEADER, *csv_lines]))
    return str(root)


def write_market(folder: Path, **tables: Iterable[Sequence]) -> Path:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def write_dirty_market(folder: Path, seed: int = 7) -> Path:
    """Write a dataset with every kind of data quality issue and a hot key in about a third of each table."""
    generator = _DirtyMarketGenerator(random.Random(seed))
    return write_market(
        folder, **{name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    )


class _DirtyMarketGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.days = [
            day for n, day in enumerate(weekdays(420, dt.date(2023, 1, 2))) if n % 41
        ]
        self.regular = [HOT, *(f"S{index:02d}" for index in range(12))]
        self.symbols = [*self.regular, *EDGE_CASE_SYMBOLS, "FLAT", "ONE", "ABSENT"]
        self.bars = self._bars()

    def _maybe(self, value, null_rate: float = 0.04):
        return None if self.chance.random() < null_rate else value

    def _symbol(self) -> str:
        return HOT if self.chance.random() < 0.35 else self.chance.choice(self.symbols)

    def _price(self) -> float:
        return round(self.chance.uniform(40, 60), 4)

    def _values(self, close: float) -> tuple:
        volume = self.chance.choice(
            [0, 100, 120, 150, 200, 200, 900]
        ) * self.chance.randint(1, 3)
        return close * 0.995, close * 1.01, close * 0.99, close, volume

    def _period(self) -> list:
        bounds = sorted(
            self.chance.choices(self.days, k=2), reverse=self.chance.random() < 0.1
        )
        return [self._maybe(bound, 0.25) for bound in bounds]

    def _moment(self) -> dt.datetime:
        return dt.datetime(2025, 3, 9) + dt.timedelta(
            minutes=30 * self.chance.randrange(-40, 40)
        )

    def _shuffled_with_copies(self, rows: list) -> list:
        rows = (
            rows
            + self.chance.choices(rows, k=len(rows) // 12)
            + rows[:1] * (len(rows) // 5)
        )
        return self.chance.sample(rows, len(rows))

    def _bars(self) -> list[tuple]:
        rng, rows = self.chance, []
        trends = [[rng.gauss(0, 0.02) for _ in self.days] for _ in range(3)]
        for index, symbol in enumerate([*self.regular, *EDGE_CASE_SYMBOLS, None]):
            close = self._price()
            start = rng.randrange(100) if index < 13 else 340
            for day, trend in list(zip(self.days, trends[index % 3]))[
                start : 410 - index
            ]:
                close = round(close * math.exp(trend + rng.gauss(0, 0.011)), 4)
                if rng.random() < 0.96:
                    rows.append((symbol, day, *self._values(close)))
        rows += [("FLAT", day, 5.0, 5.0, 5.0, 5.0, 0) for day in self.days[200:300]]
        rows.append(("ONE", self.days[5], *self._values(3.0)))
        rows.append(("ONE", dt.date(2023, 1, 7), *[None] * 5))
        rows_to_corrupt = [row for row in rows if row[0] in ("S09", "007")]
        for symbol, day, *_, close, _ in rng.sample(rows_to_corrupt, 60):
            bad_close = rng.choice([0.0, -close, 100 * close, close + 1])
            rows.append(
                tuple(
                    map(
                        self._maybe, (symbol, day, *self._values(bad_close)), [0.15] * 7
                    )
                )
            )
        rows += [
            (HOT, self.days[150], *self._values(self._price())) for _ in range(700)
        ]
        rows += [(HOT, self.days[200], *[None] * 4, -1)] * 90 + [(None,) * 7] * 70
        return self._shuffled_with_copies(rows)

    def stock_bars(self) -> list[tuple]:
        return self.bars

    def market_sessions(self) -> list[tuple]:
        hours = dt.time(9, 30), dt.time(16)
        return [
            (day, *(dt.datetime.combine(day, time) for time in hours))
            for day in self.days
        ]

    def listings(self) -> list[tuple]:
        return [
            (
                symbol,
                f"Company {index % 9}",
                self._maybe(
                    self.chance.choice(["Energy", "Energy", "Mining", "unknown"]), 0.2
                ),
                self._maybe("G1" if index % 5 else "G2", 0.1),
                self._maybe(self.days[0], 0.2),
                self._maybe(self.chance.choice(self.days[380:]), 0.6),
            )
            for index, symbol in enumerate(self.symbols)
            if symbol != "S03"
        ]

    def trades(self) -> list[tuple]:
        rng, rows = self.chance, []
        # DST started in New York on 2024-03-10; exchange timestamps must not skip that hour.
        days = [self.days[320]] * 12 + [
            *self.days[:3],
            *self.days[350:353],
            dt.date(2024, 3, 10),
        ]
        for trade_id in rng.sample(range(10**6), 2500):
            midnight = dt.datetime.combine(rng.choice(days), dt.time())
            traded_at = midnight + dt.timedelta(seconds=150 * rng.randrange(576))
            delay = dt.timedelta(
                microseconds=rng.choice([-5, 0, 10**7, 10**7 + 1, 3 * 10**11])
            )
            price = self._maybe(rng.choice([0.0, 500.0, *[self._price()] * 19]))
            shares = self._maybe(rng.choice([0, 1, 5, 10, 10, 50, 400]))
            venue = self._maybe(rng.choice(["A", "A", "B", ""]))
            symbol = self._maybe(self._symbol())
            rows.append(
                (trade_id, symbol, traded_at, price, shares, venue, traded_at + delay)
            )
        return self._shuffled_with_copies(rows)

    def bar_updates(self) -> list[tuple]:
        rng, rows = self.chance, []
        repeated_values = [self._values(50.0), self._values(0.0), (None,) * 5]
        hot_key = (HOT, self.days[150])
        for update_id in range(900):
            key = (self._symbol(), rng.choice(self.days)) if update_id % 3 else hot_key
            values = rng.choice([*repeated_values, *[self._values(self._price())] * 3])
            operation, values = (
                ("delete", [None] * 5) if rng.random() < 0.2 else ("upsert", values)
            )
            if key[0] != "ONE":
                rows.append((update_id, self._moment(), operation, *key, *values))
        rows.append(
            (1000, dt.datetime(2025, 4, 1), "delete", "ONE", self.days[5], *[None] * 5)
        )
        rows.append(
            (
                -1,
                dt.datetime(2025, 1, 1),
                "upsert",
                "ONE",
                self.days[5],
                *repeated_values[0],
            )
        )
        return self._shuffled_with_copies(rows)

    def vendor_frames(self) -> list[tuple]:
        rng, rows = self.chance, []
        for frame_id in range(60):
            extra_columns = rng.sample(["Volume", "Adj Close", "X"], 2)
            columns = ["Open", "HIGH", "low", "Close", *extra_columns]
            ticker, columns = self._symbol(), rng.sample(columns, len(columns))
            days = rng.choice(
                [[], [dt.date(2019, 12, 31)], *[[None, *self.days[:70]]] * 5]
            )
            quotes = [
                {"date": day, "cells": [self._cell(name) for name in columns]}
                for day in days
            ]
            header = [[name, ticker][: 1 + frame_id % 2] for name in columns]
            fetched_at = dt.datetime(2025, 1, rng.randint(1, 3))
            rows.append((frame_id, ticker, fetched_at, header, quotes + quotes[-1:]))
        return rows

    def vendor_refetches(self) -> list[tuple]:
        rng, rows = random.Random(0), []
        for frame_id in range(100, 112):
            columns = rng.sample(["Open", "HIGH", "low", "Close", "Volume"], 5)
            days = [None, *self.days[40:90], self.days[50]] if frame_id % 4 else []
            quotes = [
                {"date": day, "cells": [float(rng.randrange(9))] * 5} for day in days
            ]
            ticker = rng.choice([HOT, "S01", "007"])
            fetched_at = dt.datetime(2025, 4, 1)
            rows.append(
                (frame_id, ticker, fetched_at, [[name] for name in columns], quotes)
            )
        return rows

    def _cell(self, column: str) -> float | None:
        valid_value = (
            float(self.chance.randrange(10**10))
            if column == "Volume"
            else self._price()
        )
        return self.chance.choice([math.nan, None, 0.0, *[valid_value] * 40])

    def landing_files(self) -> list[tuple]:
        rng, files = self.chance, {}
        malformed = [
            HEADER,
            " ",
            "A,2023-02-30,1,1,1,1,1",
            "A,2023-1-2,1,1,1,1,1",
            "A,,1,1,1,1,1.5",
        ]
        malformed += ["A,,1,1", "A,,1,1,1,1,1,", "A,,1d,1,1,1,1", "A,,1e999,1,1,1,1"]
        malformed += ["A,,1,1,1,1,NaN"]
        malformed += [
            "A,,Infinity,1,1,1,1",
            "A,,1,1,1,1,1e30",
            "A,,1,1,1,1,1\rA,,1,1,1,1,1",
        ]
        edge_cases = [
            "",
            ",,,,,,",
            " A ,2023-03-01,NaN,-.5,1e2,3.,12.0",
            '"A,,,,,,9007199254740993',
        ]
        source_bars = [
            bar for bar in self.bars if bar[0] in ("S01", "S02", "007", "HOT ", HOT)
        ]

        def render_csv(lines: list[str]) -> str:
            newline = rng.choice(["\n", "\r\n"])
            first_line = rng.choice(
                [HEADER, HEADER, "\ufeff" + HEADER, "", "A,,1,1,1,1,1"]
            )
            return newline.join([first_line, *lines]) + rng.choice([newline, ""])

        def sample_lines(count: int, include_malformed: bool) -> list[str]:
            bars = [
                (*bar[:6], rng.choice([bar[6], 5]))
                for bar in rng.sample(source_bars, count)
            ]
            lines = [
                ",".join("" if value is None else str(value) for value in bar)
                for bar in bars
            ]
            lines += lines[:2] + edge_cases + malformed * include_malformed
            return rng.sample(lines, len(lines))

        names = [
            "A.csv",
            "_B.csv",
            ".C.csv",
            "D é:%41[1]#?.csv",
            "E.CSV",
            "F.csv.gz",
            "notes.txt",
        ]
        names += ["old_all_stocks.csv", "ALL_STOCKS.csv"]
        for index in range(12):
            folder = rng.choice(["run", "_run", "run=é :", "all_stocks"]) + str(index)
            lines_by_file = {
                name: sample_lines(20, index % 4 == 0)
                for name in rng.sample(names, index % 6)
            }
            lines_by_file["all_stocks.csv"] = [
                line for lines in lines_by_file.values() for line in lines[1:]
            ] + edge_cases
            files |= {
                (folder, name): render_csv(lines)
                for name, lines in lines_by_file.items()
            }
        files |= {
            ("big", f"{index}.csv"): render_csv(sample_lines(30, False))
            for index in range(25)
        }
        files["big", "all_stocks.csv"] = render_csv(sample_lines(600, False))
        files |= {
            ("blank", "empty.csv"): "",
            ("blank", "all_stocks.csv"): render_csv(edge_cases),
        }
        files |= {("headed", "A.csv"): HEADER, ("nothing", "notes.txt"): "no bars here"}
        return [
            (*key, dt.datetime(2025, 1, rng.randint(1, 3)), text)
            for key, text in files.items()
        ]

    def corporate_actions(self) -> list[tuple]:
        rng, rows = self.chance, []
        for action_id in range(450):
            action_type = rng.choice(
                ["split", "dividend", "rename", "rename", "rename"]
            )
            value_by_type = {
                "split": rng.choice([0.0, 0.5, 2.0]),
                "dividend": rng.choice([0.0, 0.4, 1.5, 500.0]),
                "rename": self._symbol(),
            }
            values = [
                self._maybe(value_by_type[name]) if name == action_type else None
                for name in value_by_type
            ]
            ex_date = rng.choice(self.days[315:360])
            rows.append(
                (
                    action_id,
                    self._symbol(),
                    action_type,
                    ex_date,
                    *values,
                    self._moment(),
                )
            )
        return rows

    def watchlists(self) -> list[tuple]:
        watchlist_ids = [0] * 40 + self.chance.choices(range(1, 16), k=80)
        symbols = [*(self._symbol() for _ in watchlist_ids[2:]), "MISSPELT", None]
        rows = [(*entry, *self._period()) for entry in zip(watchlist_ids, symbols)]
        return self._shuffled_with_copies(rows)

    def view_requests(self) -> list[tuple]:
        return [
            (request_id, self._moment(), self._symbol(), *self._period())
            for request_id in range(40)
        ]
