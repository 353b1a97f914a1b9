"""Replay the full push log against an in-memory database, one statement at a time."""

from collections import defaultdict

import pyarrow.parquet as pq

from tests.model.world import MODES, get_values
from tests.support import assert_same_rows


class IndexedTable:
    """In-memory table that lazily builds an index for each combination of lookup columns."""

    def __init__(self, rows):
        self.rows = {id(row): row for row in rows}
        self.indexes = {}

    def find(self, columns, values):
        columns = tuple(columns)
        if columns not in self.indexes:
            self.indexes[columns] = defaultdict(dict)
            for row_id, row in self.rows.items():
                self.indexes[columns][get_values(row, columns)][row_id] = row
        return (
            {}.values()
            if None in values
            else self.indexes[columns][tuple(values)].values()
        )

    def swap(self, old_rows, new_rows):
        for row in old_rows:
            for rows_by_id in (
                self.rows,
                *(
                    index[get_values(row, columns)]
                    for columns, index in self.indexes.items()
                ),
            ):
                del rows_by_id[id(row)]
        for row in new_rows:
            for rows_by_id in (
                self.rows,
                *(
                    index[get_values(row, columns)]
                    for columns, index in self.indexes.items()
                ),
            ):
                rows_by_id[id(row)] = row


class InMemoryDatabase:
    def __init__(self, world):
        self.world = world
        self.tables = {
            name: IndexedTable(rows) for name, rows in world.database().items()
        }

    def run(self):
        """Apply each push in arrival order and yield its outcome."""
        for push, lines in self.world.pushes():
            report = {
                "push_id": push.push_id,
                "outcome": "applied",
                "applied_lines": 0,
                "failed_line": None,
                "reason": None,
            }
            if push.table_name not in self.tables or push.push_mode not in MODES:
                yield report | {"outcome": "refused", "reason": "bad_request"}
                continue
            if push.push_mode == "truncate":
                self.truncate(push.table_name)
            for line in lines:
                if reason := line.fault or self.execute(line):
                    report |= {
                        "outcome": "stopped",
                        "failed_line": line.line_no,
                        "reason": reason,
                    }
                    break
                report["applied_lines"] += 1
            yield report

    def truncate(self, table_name):
        self.tables[table_name] = IndexedTable([])
        for fk in self.world.relations:
            if fk.parent == table_name != fk.child:
                self.truncate(fk.child)

    def execute(self, line):
        """Execute one statement, rolling it back and returning the reason if it violates a constraint."""
        table_name = line.push.table_name
        mode = line.push.push_mode
        table = self.tables[table_name]
        pk_columns = self.world.keys[table_name]
        match = (
            line.match
            if mode in ("update", "delete")
            else {
                column: line.values[column] for column in pk_columns if mode == "upsert"
            }
        )
        old_rows = list(table.find(match, match.values())) if match else []
        new_rows = [] if mode == "delete" else [row | line.values for row in old_rows]
        written_columns = set(line.values) - set(match)
        if not old_rows and mode in ("insert", "truncate", "upsert"):
            new_rows = [self.world.new_row(line)]
            written_columns = set(self.world.types[table_name])
        enforce_fks = not line.push.disable_constraints
        if (
            enforce_fks
            and mode == "delete"
            and len(old_rows) > 1
            and self.has_children(table_name, old_rows)
        ):
            return "referenced"
        table.swap(old_rows, new_rows)
        if reason := self.violation(
            table_name, old_rows, new_rows, written_columns, enforce_fks
        ):
            table.swap(new_rows, old_rows)
        return reason

    def violation(self, table_name, old_rows, new_rows, written_columns, enforce_fks):
        table = self.tables[table_name]
        pk_columns = self.world.keys[table_name]
        if pk_columns and any(None in get_values(row, pk_columns) for row in new_rows):
            return "null_key"
        if pk_columns and any(
            len(table.find(pk_columns, get_values(row, pk_columns))) > 1
            for row in new_rows
        ):
            return "duplicate_key"
        foreign_keys = self.world.relations if enforce_fks else []
        for fk in foreign_keys:
            if fk.child == table_name and written_columns.intersection(fk.child_keys):
                parent_table, references = self.tables[fk.parent], [
                    get_values(row, fk.child_keys) for row in new_rows
                ]
                if any(
                    None not in key and not parent_table.find(fk.parent_keys, key)
                    for key in references
                ):
                    return "orphan"
        removed_rows = [
            row
            for row in old_rows
            if pk_columns and not table.find(pk_columns, get_values(row, pk_columns))
        ]
        return (
            "referenced"
            if enforce_fks and self.has_children(table_name, removed_rows)
            else None
        )

    def has_children(self, table_name, rows):
        foreign_keys = [fk for fk in self.world.relations if fk.parent == table_name]
        return any(
            self.tables[fk.child].find(fk.child_keys, get_values(row, fk.parent_keys))
            for fk in foreign_keys
            for row in rows
        )


def assert_replay_matches_model(world, outcomes, output_dir):
    database = InMemoryDatabase(world)
    assert_same_rows(outcomes, list(database.run()))
    for name, table in database.tables.items():
        assert_same_rows(
            pq.read_table(f"{output_dir}/{name}").to_pylist(), table.rows.values()
        )
