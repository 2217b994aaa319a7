"""Source table generators for tests. All values, including malformed strings, are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from weekledger.sources.datasets import SCHEMAS
from weekledger.store_weeks import CSV_HEADER, MEASURES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_STORE, HOT_DAY = 7, date(2025, 1, 3)
_STORES = [-1, 0, 1, 2, HOT_STORE, 2**31 - 1, 2**40]
_DAYS = [
    *(HOT_DAY + timedelta(weeks=offset) for offset in range(-4, 4)),
    *(HOT_DAY - timedelta(weeks=offset) for offset in (51, 52, 53)),
    date(2024, 12, 31),
    date(2025, 1, 4),
    date(1969, 12, 31),
    date(1582, 10, 10),
]
_COMMITS = [
    *(f"2024120{day}000000000" for day in range(1, 7)),
    *(
        "20241231235959999",
        "20250304104111538",
        "20250304104111539",
        "20250304104111540",
    ),
    *(
        "20250309023000000",
        "20250515000000000",
        "20250515000000001",
        "20991231235959999",
    ),
]
_STORE_TEXTS = [
    None,
    "",
    " ",
    " 7 ",
    "007",
    "+7",
    "7.7",
    "7.",
    "-0.5",
    ".5",
    "7e0",
    "S-7",
    "７",
    "2147483648",
    "#7",
]
_DATE_TEXTS = [
    *(
        None,
        "",
        "\t",
        " 2025-01-03",
        "2025-01-03\n",
        "2025-1-3",
        "2025-01",
        "2025",
        "2025-02-30",
        "03-01-2025",
    ),
    *(
        "2025-01-03 10:00:00",
        "2025-01-03T7:5",
        "2025-01-03 25:00",
        "2025-01-03 noon",
        "2025/01/03",
        "20250103",
    ),
    *("2025-01-03\r", "0001-01-01", "1582-10-10", "9999-12-31"),
]
_NUMBER_TEXTS = [
    *(
        None,
        "",
        " 1 ",
        "1.0",
        ".5",
        "5.",
        "-0",
        "1e3",
        "1d",
        "0x1p3",
        "1,234",
        "$5",
        "1 ",
        "\r2\r\n",
        "\x001",
    ),
    *("NaN", "nan", "-NaN", "+Inf", "-infinity", "TRUE", "3\r"),
    *('error: "bad", twice\nover', '"', "\\", '\\"', "x" * 5000),
]
_FILE_NAMES = [
    "w_2024-12.csv",
    "w_2025-01.csv",
    "w_2025-01 (copy)+%41.csv",
    "a/b=[é]*_2025-13.csv",
    "_notes",
    "007",
]
_BAD_PAYLOADS = [
    *(
        None,
        "",
        "null",
        "7",
        '"U"',
        "[]",
        "{}",
        "not json",
        '{"op":"U","sale_date":"2025-01-03"',
    ),
    *(
        '{"op":"U","sale_date":"2025-01-03"} x',
        '[{"op":"U","sale_date":"2025-01-03"}]',
        "{'op':'U'}",
    ),
    *(
        '{"op":"u","sale_date":"2025-01-03"}',
        '{"OP":"U"}',
        '{"op":["U"]}',
        '{"body":{"op":"U"}}',
        '{"op":"D"}',
    ),
    *(
        '{"op":"U","sale_date":20250103}',
        '{"op":"D","sale_date":"2025-1-3"}',
        '{"op":"U","sale_date":"2025-02-29"}',
    ),
]


def write_source_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write each source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


class _ValueGenerator(Random):
    """Generate mostly typical values with some edge cases. One hot key accounts for a third of all draws."""

    def mostly(self, typical, edge_cases: list, edge_case_rate: float = 0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else typical

    def key(self) -> tuple[int, date, int]:
        store, day = self.mostly(
            (self.choice(_STORES), self.choice(_DAYS)), [(HOT_STORE, HOT_DAY)], 1 / 3
        )
        return (
            store,
            day,
            self.mostly(day.year * 100 + day.month, [202411, 202501, -5], 0.1),
        )

    def number(self, *typical: float) -> float | None:
        return self.mostly(
            self.choice(typical),
            [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -250.0],
            0.15,
        )

    def measures(self) -> tuple:
        flag = self.mostly(self.choice([0, 1]), [None, 2], 0.1)
        sales = self.number(100.0, 100.0, 120.0, 125.5, 900.25)
        return (
            sales,
            flag,
            self.number(40.0, 61.5),
            self.number(3.0, 3.5),
            self.number(200.0),
            self.number(5.0, 6.5),
        )

    def texts(self) -> tuple:
        store, day, _ = self.key()
        measures = [self.mostly(str(value), _NUMBER_TEXTS) for value in self.measures()]
        return (
            self.mostly(str(store), _STORE_TEXTS),
            self.mostly(str(day), _DATE_TEXTS),
            *measures,
        )

    def hand_typed_key(self) -> tuple:
        store, day, month = self.key()
        return (
            self.mostly(store, [None], 0.05),
            self.mostly(str(day), _DATE_TEXTS),
            self.mostly(month, [None, 2**35]),
        )

    def moment(self) -> datetime:
        """Draw a timestamp. Values cover ties, exact ten-day intervals and the New York DST gap."""
        offset = timedelta(
            days=self.choice([0, 10, 20, 33, 58, 90]),
            microseconds=self.choice([0, 0, 1, 1999]),
        )
        return datetime(2025, 3, 9, 2, 30) + offset


def _history(rng: _ValueGenerator) -> list[tuple]:
    rows = []
    for store, day, month, commit in sorted(
        {(*rng.key(), rng.choice(_COMMITS)) for _ in range(700)}
    ):
        op = rng.mostly("U", ["D"])
        rows.append(
            (
                store,
                day,
                *(rng.measures() if op == "U" else [None] * 6),
                month,
                commit,
                op,
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_staged_row(rng: _ValueGenerator) -> tuple:
    store, day, month = (rng.mostly(field, [None], 0.05) for field in rng.key())
    return (
        rng.choice(["2024-11", "2024-12", "2025-01", "2025-02", "late/1"]),
        store,
        day,
        *rng.measures(),
        month,
    )


def _generate_upsert_row(rng: _ValueGenerator) -> tuple:
    (store, day, month), (sales, flag, *other_measures) = (
        rng.hand_typed_key(),
        rng.measures(),
    )
    return (
        rng.choice([-2, 1, 3, 10, 99]),
        store,
        day,
        sales,
        rng.mostly(flag, [2**33], 0.05),
        *other_measures,
        month,
    )


def _generate_files_and_lines(rng: _ValueGenerator) -> tuple[list[tuple], list[tuple]]:
    column_names = list(CSV_HEADER.values())
    header = ",".join(column_names)
    noon = datetime(2025, 6, 1, 12)
    files = [
        (1, "w_2024-12.csv", noon, header),
        (2, "w_2024-12.csv", noon, ",".join(reversed(column_names)).upper()),
        (3, "w_2024-12.csv", noon + timedelta(days=1), header.replace("CPI", " CPI")),
        (4, "w_2025-01.csv", noon, f'"Note, long",{header},store,,sale_month,a.b'),
        (5, "w_2025-02.csv", noon, header),
        (6, "notes.csv", noon, header),
        (7, "w_2025-03.csv", noon, None),
        (8, "other_2025-04.csv", noon, header),
        (9, "w_2025-04.csv", noon, ""),
    ]
    bad_lines = [
        "",
        "  ",
        "\t",
        header,
        "TOTAL;5",
        '7,2025-01-03,"cut, short',
        ",,,,,,,",
        '"",""',
        "1,2,3,4,5,6,7,8,9",
    ]

    def generate_line() -> str:
        fields = [
            text or ""
            for text in (*rng.texts(), *rng.texts())
            if '"' not in (text or "")
        ]
        return ",".join(
            f'"{field}"' if "," in field else field
            for field in fields[: rng.choice([8, 8, 13])]
        )

    file_ids = [1, 2, 3, 4, 6, 7, 8, 9, 77]
    lines = [
        (line_id, rng.choice(file_ids), rng.mostly(generate_line(), bad_lines))
        for line_id in range(300)
    ]
    return files, [*lines, (300, 5, " ")]


def _generate_messages(rng: _ValueGenerator) -> list[tuple]:
    rows = []
    for message_id in range(-5, 400):
        store, day, _ = rng.key()
        measures = [
            value if value is None or math.isfinite(value) else str(value)
            for value in rng.measures()
        ]
        edge_cases = ["7", "", "NaN", True, [1], {"a": 1}, 1.0, 2**31, 2**70]
        fields = {
            name: rng.mostly(measure, edge_cases, 0.1)
            for name, measure in zip(MEASURES, measures)
        }
        extra = rng.mostly(
            {},
            [
                {"note": "é" * 3000},
                {"Op": "D"},
                {"items": [], "error": 1, "_seal": [0]},
            ],
        )
        payload = json.dumps(
            {**extra, **fields, "op": rng.mostly("U", ["D"]), "sale_date": str(day)}
        )
        sent_at = rng.moment()
        arrived_at = sent_at + rng.choice(
            [-1, 0.25, 3600, 3600.000001, 4e6]
        ) * timedelta(seconds=1)
        sender_fields = rng.mostly(store, [None], 0.05), rng.mostly(
            sent_at, [None], 0.05
        )
        rows.append(
            (message_id, *sender_fields, arrived_at, rng.mostly(payload, _BAD_PAYLOADS))
        )
    return rows + rng.choices(rows, k=60)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small tables with nulls, duplicates, ties, non-finite numbers, malformed text and unusual names."""
    rng = _ValueGenerator(seed)
    files, lines = _generate_files_and_lines(rng)
    exports = [(rng.choice(_FILE_NAMES), *rng.texts()) for _ in range(600)]
    return {
        "export_rows": [*exports, *exports[:40], (_FILE_NAMES[0], *[None] * 8)],
        "drop_files": files,
        "drop_lines": lines,
        "staged_weeks": [_generate_staged_row(rng) for _ in range(200)],
        "week_history": _history(rng),
        "change_batches": [
            (batch_id, rng.moment()) for batch_id in (10, -2, 1, 2, 3, 4)
        ],
        "upsert_rows": [_generate_upsert_row(rng) for _ in range(200)],
        "delete_keys": [
            (rng.choice([1, 2, 10, 50]), *rng.hand_typed_key()) for _ in range(80)
        ],
        "feed_messages": _generate_messages(rng),
    }
