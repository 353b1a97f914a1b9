"""Load a directory of Parquet tables into memory and parse its push and pull logs."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model.wire import INVALID, JsonNumber, comparable, convert, parse_object

MODES = ("insert", "update", "delete", "truncate", "upsert")


def get_values(row, names):
    return tuple(row.get(name) for name in names)


def row_matches(row, values):
    return all(
        value is not None and comparable(row[name]) == comparable(value)
        for name, value in values.items()
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@dataclass
class Line:
    push: SimpleNamespace | None
    push_id: int
    line_no: int
    read_at: object
    line_text: str
    fields: dict | None = None
    values: dict | None = None
    match: dict | None = None
    fault: str | None = None

    @property
    def id(self):
        return {"push_id": self.push_id, "line_no": self.line_no}

    @property
    def changes(self):
        return {
            name: value for name, value in self.values.items() if name not in self.match
        }


class World:
    def __init__(self, folder):
        self.folder = str(folder)
        self._tables = {}
        columns = sorted(
            self.rows("catalog_columns"), key=lambda column: column["column_pos"]
        )
        self.columns = dict(group_by(columns, lambda column: column["table_name"]))
        self.types = {
            name: {c["column_name"]: c["type_name"] for c in table_columns}
            for name, table_columns in self.columns.items()
        }
        self.keys = {
            name: [
                c["column_name"]
                for c in sorted(table_columns, key=lambda c: c["key_seq"] or 0)
                if c["key_seq"]
            ]
            for name, table_columns in self.columns.items()
        }
        relation_rows = sorted(
            self.rows("catalog_relations"), key=lambda row: row["key_seq"]
        )
        self.relations = [
            SimpleNamespace(
                name=name,
                parent=fk_rows[0]["parent_table"],
                child=fk_rows[0]["child_table"],
                parent_keys=[row["parent_column"] for row in fk_rows],
                child_keys=[row["child_column"] for row in fk_rows],
            )
            for name, fk_rows in group_by(
                relation_rows, lambda row: row["fk_name"]
            ).items()
        ]

    def rows(self, table):
        """Return a fresh copy of a table's rows."""
        if table not in self._tables:
            self._tables[table] = [
                {
                    column: tuple(value) if isinstance(value, list) else value
                    for column, value in row.items()
                }
                for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
            ]
        return [dict(row) for row in self._tables[table]]

    def by_id(self, table):
        return {next(iter(row.values())): row for row in self.rows(table)}

    def database(self):
        return {name: self.rows(name) for name in self.types}

    @cached_property
    def defaults(self):
        def parse_default(column):
            return convert(
                parse_object(f'{{"value": {column["default_json"] or "null"}}}')[
                    "value"
                ],
                column["type_name"],
            )

        return {
            name: {column["column_name"]: parse_default(column) for column in columns}
            for name, columns in self.columns.items()
        }

    def new_row(self, line):
        return self.defaults[line.push.table_name] | line.values

    @cached_property
    def stored_keys(self):
        return {
            name: {get_values(row, pk_columns) for row in self.rows(name)}
            for name, pk_columns in self.keys.items()
        }

    def is_orphan(self, table, row):
        references = [
            (fk.parent, get_values(row, fk.child_keys))
            for fk in self.relations
            if fk.child == table
        ]
        return any(
            None not in key and key not in self.stored_keys[parent]
            for parent, key in references
        )

    @cached_property
    def requests(self):
        return {
            row["push_id"]: SimpleNamespace(**row) for row in self.rows("push_requests")
        }

    @cached_property
    def all_lines(self):
        deduplicated_rows = {
            (row["push_id"], row["line_no"]): row for row in self.rows("push_lines")
        }
        lines = [
            Line(self.requests.get(row["push_id"]), **row)
            for _, row in sorted(deduplicated_rows.items())
        ]
        for line in lines:
            line.fields = parse_object(line.line_text)
            line.fault = self._fault(line)
        return lines

    def _fault(self, line):
        push = line.push
        if (
            push is None
            or push.table_name not in self.types
            or push.push_mode not in MODES
        ):
            return "bad_request"
        if line.fields is None:
            return "malformed"
        schema = self.types[push.table_name]
        pk_columns = self.keys[push.table_name]
        match_columns = set(
            pk_columns if push.key_override is None else push.key_override
        ) & set(schema)
        fields = {
            name: value
            for name, value in line.fields.items()
            if push.push_mode != "delete" or name in match_columns
        }
        if set(fields) - set(schema):
            return "unknown_field"
        line.values = {
            name: convert(value, schema[name]) for name, value in fields.items()
        }
        line.match = {
            name: value for name, value in line.values.items() if name in match_columns
        }
        if any(value is INVALID for value in line.values.values()):
            return "bad_value"
        if (
            not line.match
            if push.push_mode in ("update", "delete")
            else None in get_values(line.values, pk_columns)
        ):
            return "no_key"
        return "no_change" if push.push_mode == "update" and not line.changes else None

    def pushes(self, table=None, *modes, override=lambda names: True):
        """Yield (push, lines) in arrival order, filtered by table, mode and key override."""
        lines_by_push = group_by(self.all_lines, lambda line: line.push_id)
        for push in sorted(
            self.requests.values(), key=lambda push: (push.received_at, push.push_id)
        ):
            matches_mode = not modes or push.push_mode in modes
            if (
                table in (None, push.table_name)
                and matches_mode
                and override(push.key_override)
            ):
                yield push, lines_by_push[push.push_id]

    def good_lines(self, *args, **kwargs):
        return [
            line
            for _, lines in self.pushes(*args, **kwargs)
            for line in lines
            if not line.fault
        ]

    def applied_lines(self, *args, **kwargs):
        return [
            line
            for _, lines in self.pushes(*args, **kwargs)
            for line in take_until_fault(lines)
        ]

    @cached_property
    def pulls(self):
        return [
            self._pull(SimpleNamespace(**row, verdict="bad"))
            for row in self.rows("pull_requests")
        ]

    def _pull(self, pull):
        schema = self.types.get(pull.table_name)
        filter_spec = (
            {"values": {}, "limit": JsonNumber("0")}
            if pull.filter_json is None
            else parse_object(pull.filter_json)
        )
        if (
            schema is None
            or filter_spec is None
            or pull.select_columns == ()
            or set(pull.select_columns or ()) - set(schema)
        ):
            return pull
        values, limit, where = get_values(filter_spec, ["values", "limit", "where"])
        if not (
            isinstance(values, dict)
            and isinstance(limit, JsonNumber)
            and isinstance(where, str | None)
        ):
            return pull
        pull.values = {
            name: convert(value, schema[name]) if name in schema else INVALID
            for name, value in values.items()
        }
        if any(
            value is INVALID
            for value in [*pull.values.values(), convert(limit, "integer")]
        ):
            return pull
        pull.limit = int(limit.text) if int(limit.text) > 0 else None
        pull.selected = [
            name for name in schema if name in (pull.select_columns or schema)
        ]
        pull.where = where
        pull.verdict = "has_where" if (where or "").strip(" \t\n\r\f\v") else "ok"
        return pull


def by_key(names):
    return names is None


def take_until_fault(lines):
    for line in lines:
        if line.fault:
            return
        yield line
