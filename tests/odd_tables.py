"""Generate a small film-hire database full of edge cases. All personal data and input lines are synthetic."""

import base64
import datetime
import json
import random
from decimal import Decimal

import pyarrow.parquet as pq
from rowferry.plans.film_hire import CATALOG, MEMBERS

LOG_START = datetime.datetime(2025, 1, 12)
LARGE_ID = 2**62
IDS = {
    "store_id": [1, 2, 3, LARGE_ID],
    "film_id": [*range(1, 7), LARGE_ID + 1],
    "copy_no": [1, 2, 3, -32768],
    "member_id": [*range(1, 61), -101, -100, -1, LARGE_ID, LARGE_ID + 1, -(2**63)],
    "rental_id": [*range(1, 121), LARGE_ID + 1, LARGE_ID + 2, LARGE_ID + 3, -5],
}
UNUSED_IDS = {
    "store_id": range(8, 10),
    "film_id": range(8, 12),
    "copy_no": range(8, 10),
    "member_id": range(70, 90),
    "rental_id": range(200, 290),
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "plain",
    "Plain",
    "plain ",
    'say "hi"\\',
    "two\nlines\r",
    "é",
    "e\u0301",
    "🎞" * 9,
    ":1",
    "1:",
    "[x]",
    "null",
    "x" * 90,
]
COLUMN_VALUES = {
    "email": [
        "none@x.example",
        "none@x.example",
        " NONE@X.example ",
        "É@x.example",
        "é@x.example",
        "a@x.example",
        "",
        "  ",
    ],
    "full_name": ["Ab Cd", "Ab Cd", "ab cd", "Ef Gh", ""],
    "rental_status": [
        "open",
        "returned",
        "returned",
        "overdue",
        "lost",
        "Lost",
        "void",
        "returned ",
    ],
    "opens_at": ["08:00:00", "09:15:00", "10:00:00"],
    "tinyint": [0, 5, -128, 127],
    "smallint": [1999, -32768, 32767],
    "integer": [0, 1, 8, 101, -(2**31), 2**31 - 1],
    "bigint": [0, 2**53 + 1, -(2**63), 2**63 - 1],
    "decimal(10,2)": list(
        map(Decimal, ["0.00", "2.50", "-0.01", "5.01", "99999999.99"])
    ),
    "decimal(38,9)": list(
        map(Decimal, ["0", "0.000000001", "-12345678901234567890123456789.123456789"])
    ),
    "real": [0.0, 0.1, 3.4e38, 1e-45, float("nan"), float("-inf")],
    "double": [0.1, 1e300, 5e-324, float("nan"), float("inf")],
    "boolean": [True, False],
    "date": [
        datetime.date(1, 1, 1),
        datetime.date(1582, 10, 10),
        datetime.date(2023, 5, 6),
        datetime.date(2024, 2, 29),
    ],
    "timestamp": [
        datetime.datetime(1, 1, 1),
        datetime.datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime.datetime(2024, 3, 10, 2, 30),
        datetime.datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.datetime(9999, 12, 31, 23, 59, 59, 120000),
    ],
    "varbinary": [b"", b"\x00", b"\x01\x02", bytes(range(200))],
    "varchar[]": [[], [None], ["Set tour", "", None, 'b"]']],
    "integer[]": [[], [None, 1], [-(2**31), 8]],
}
# Deliberately invalid or unusual JSON values, injected into columns of every type.
EDGE_CASE_JSON_VALUES = [
    *[
        '"08"',
        '" 7"',
        '"7\\n"',
        "1.0",
        "1e2",
        '""',
        '"0x"',
        '"0x-1"',
        "9223372036854775808",
        "-0",
    ],
    *["true", "[1]", '{"a":1}', "2.345", '"2.5"', '"AQI"'],
    *[
        '"2024-02-30"',
        '"2024-03-05 10:00"',
        '"2024-03-05T24:00"',
        '"2024-03-05T10:00[UTC]"',
    ],
]
MALFORMED_LINES = [
    "",
    " ",
    "[]",
    "null",
    "words",
    "{'a': 1}",
    '{"a": 1,}',
    "{} {}",
    "{}]",
    '{"a": 01}',
    '{"a": NaN}',
]
PUSH_KINDS = [
    *[("members", "update", None)] * 8,
    *[("rentals", "insert", None)] * 8,
    *[
        (table, mode, None)
        for table in ("members", "rentals", "copies")
        for mode in ("insert", "update", "delete")
    ]
    * 2,
    *[
        ("members", "upsert", None),
        ("films", "upsert", None),
        ("payments", "insert", None),
        ("members", "update", ["email"]),
    ]
    * 2,
    ("films", "insert", None),
    ("stores", "update", None),
    ("payments", "truncate", None),
    ("payments", "delete", ["member_id", "paid_at"]),
    ("payments", "delete", ["rental_id", "amount", "nonsense", None]),
    ("rentals", "delete", ["member_id", "due_on", "member_id"]),
]
EDGE_CASE_PUSH_KINDS = [
    ("Members", "insert", None),
    ("members", "INSERT", None),
    ("members", None, None),
    ("payments", "update", None),
    ("payments", "delete", []),
]


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.seed = seed

    def chance(self, probability):
        return self.random.random() < probability

    def value(self, column, unused_ids=0.08):
        if self.chance(0.08):
            return None
        name = "member_id" if column.name == "referred_by" else column.name
        if name in IDS and self.chance(unused_ids):
            return self.random.choice(UNUSED_IDS[name])
        if name in IDS:
            return IDS[name][0] if self.chance(1 / 3) else self.random.choice(IDS[name])
        return self.random.choice(
            COLUMN_VALUES.get(name)
            or COLUMN_VALUES.get(column.type_name, EDGE_CASE_STRINGS)
        )

    def row(self, table, **overrides):
        return {
            column.name: self.value(column, unused_ids=0.04) for column in table.columns
        } | overrides

    def stored(self, table):
        if not table.keys:
            rows = [self.row(table) for _ in range(70)]
            return rows + self.random.choices(rows[:5], k=30)
        keys = [{}]
        for name in table.keys:
            keys = [key | {name: value} for key in keys for value in IDS[name]]
        rows = [self.row(table, **key) for key in keys]
        if table is MEMBERS:
            # A long chain, a path leading into a cycle, a two-node cycle and a self-reference.
            referrer_by_member = {
                key: key + 1 for key in [*range(10, 32), *range(40, 48)]
            } | {
                48: 42,
                50: 51,
                51: 50,
                52: 52,
                1: None,
            }
            rows = [
                (
                    row | {"referred_by": referrer_by_member[key], "store_id": 1}
                    if (key := row["member_id"]) in referrer_by_member
                    else row
                )
                for row in rows
            ]
        return self.random.sample(rows, len(rows))

    def mirror(self, members):
        mirror_rows = [dict(row) for row in members if not self.chance(0.1)]
        for row in mirror_rows[::2]:
            for column in self.random.sample(MEMBERS.columns[1:], 2):
                row[column.name] = self.value(column)
        return mirror_rows + [
            self.row(MEMBERS, member_id=key) for key in (75, 300, -300)
        ]

    def spelled(self, value):
        """Serialize a value to JSON, randomly choosing one of the formats that clients send."""
        choose = self.random.choice
        if isinstance(value, list):
            return "[" + ", ".join(map(self.spelled, value)) + "]"
        if isinstance(value, int) and not isinstance(value, bool):
            sign = "-" if value < 0 else choose(["", "+"])
            magnitude = abs(value)
            return choose(
                [
                    str(value),
                    str(value),
                    f'"{sign}{magnitude}"',
                    f'"{sign}0x{magnitude:X}"',
                    f'"{sign}#00{magnitude:x}"',
                    f'"{sign}0{magnitude:o}"',
                ]
            )
        if isinstance(value, Decimal):
            return choose([f"{value:f}", f"{value:e}", f"{value:.9f}4"])
        if isinstance(value, datetime.datetime):
            local_timestamp = choose(
                [
                    value.isoformat(),
                    value.isoformat(timespec="microseconds") + "999",
                    value.isoformat(timespec="minutes"),
                ]
            )
            return json.dumps(
                local_timestamp + choose(["", "Z", "-05:00", "+99:99[Some/Where]"])
            )
        if isinstance(value, datetime.date):
            return json.dumps(value.isoformat() + choose(["", "T23:59-12:00"]))
        if isinstance(value, bytes):
            return json.dumps(base64.b64encode(value).decode())
        text = json.dumps(value, ensure_ascii=self.chance(0.5))
        return f'"{text}"' if text in ("NaN", "Infinity", "-Infinity") else text

    def json_object(self, values, oddness):
        fields = [(name, self.spelled(value)) for name, value in values.items()]
        self.random.shuffle(fields)
        if fields and self.chance(2 * oddness):
            duplicate_field = (fields[0][0], self.random.choice(EDGE_CASE_JSON_VALUES))
            fields.insert(self.random.choice([0, len(fields)]), duplicate_field)
        if self.chance(oddness):
            fields.append(
                (
                    self.random.choice(["Member-ID", "legacy", "É"]),
                    self.random.choice(["1", "null"]),
                )
            )
        text = "{" + ",".join(f'"{name}" : {value}' for name, value in fields) + "}"
        return (
            self.random.choice([*MALFORMED_LINES, text[:-1], text + " x"])
            if self.chance(oddness)
            else text
        )

    def line(self, table, mode, key_override):
        values = {}
        for column in table.columns:
            is_match_column = column.name in (key_override or table.keys)
            key_probability = 0.8 if len(key_override or table.keys) > 1 else 0.98
            if self.chance(
                key_probability
                if is_match_column
                else 0.35 if mode == "update" else 0.7
            ):
                is_new_key = is_match_column and mode == "insert"
                values[column.name] = self.value(
                    column,
                    unused_ids=(
                        0.95 if is_new_key else 0.15 if is_match_column else 0.04
                    ),
                )
                if is_match_column and values[column.name] is None:
                    values[column.name] = self.value(column)
        return self.json_object(values, oddness=0.015)

    def push_log(self, base_kinds):
        kinds = [
            *base_kinds,
            *EDGE_CASE_PUSH_KINDS,
            *[("members", "truncate", None)] * (self.seed % 2),
        ]
        requests, lines = [], []
        for push_id, (name, mode, key_override) in zip(
            self.random.sample(range(1, 9999), len(kinds)), kinds, strict=True
        ):
            received_at = LOG_START + datetime.timedelta(
                hours=6 * self.random.randrange(24)
            )
            if not self.chance(0.01):
                requests.append(
                    (
                        push_id,
                        received_at,
                        name,
                        mode,
                        self.random.choice([None, False, True]),
                        key_override,
                    )
                )
            for line_no in range(
                1,
                1
                + (
                    130
                    if self.chance(0.01)
                    else self.random.choice([0, 1, 2, 2, 3, 5, 9])
                ),
            ):
                read_at = received_at + datetime.timedelta(
                    microseconds=self.random.randrange(2)
                )
                row = (
                    push_id,
                    line_no,
                    read_at,
                    self.line(CATALOG.table(name.lower()), mode, key_override),
                )
                lines += [row] * self.random.choices([0, 1, 3], [1, 90, 9])[0]
        return requests, self.random.sample(lines, len(lines))

    def pull(self, pull_id):
        choose = self.random.choice
        table = self.random.choice([*CATALOG.tables, *CATALOG.tables[3:] * 2])
        columns = (
            table.columns[:1]
            if self.chance(0.5)
            else self.random.sample(table.columns, self.random.randrange(3))
        )
        values = self.json_object(
            {column.name: self.value(column) for column in columns}, oddness=0.02
        )
        limit = choose(
            ['"5"', "null", "1.0", "2147483648"]
            if self.chance(0.04)
            else ["0", "-1", "0", "1", "3", "8"]
        )
        limit = "2147483647" if self.seed % 2 and self.chance(0.03) else limit
        where = choose(
            ['"where": "1 = 1",', '"where": "\\u00a0",', '"where": 1,']
            if self.chance(0.08)
            else ["", '"where": null,', '"where": " \\t",']
        )
        selected_columns = (
            choose([[], [None], ["FEE"]])
            if self.chance(0.04)
            else choose([None, self.random.choices(table.names, k=3)])
        )
        filter_json = f'{{"values": {values}, {where} "limit": {limit}}}'
        if self.chance(0.04):
            filter_json = choose([None, "{}", "[]", ""])
        received_at = LOG_START + datetime.timedelta(
            hours=3 * self.random.randrange(-2, 50)
        )
        return (
            pull_id,
            received_at,
            table.name.upper() if self.chance(0.02) else table.name,
            selected_columns,
            filter_json,
        )


def build_catalog_rows():
    columns = [
        (
            table.name,
            column.name,
            position,
            column.type_code,
            column.type_name,
            column.size,
            (
                None
                if column.default is None
                else json.dumps(column.default, default=float)
            ),
            table.keys.index(column.name) + 1 if column.name in table.keys else None,
        )
        for table in CATALOG.tables
        for position, column in enumerate(table.columns, 1)
    ]
    relations = [
        (
            relation.name,
            position,
            relation.parent,
            parent_key,
            relation.child,
            child_key,
        )
        for relation in CATALOG.relations
        for position, (parent_key, child_key) in enumerate(
            zip(relation.parent_keys, relation.child_keys, strict=True), 1
        )
    ]
    return columns[::-1], relations[::-1]
