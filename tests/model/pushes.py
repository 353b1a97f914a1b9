"""Reference model for push jobs, applying lines sequentially."""

import datetime
import re
from collections import Counter
from itertools import count, pairwise

from tests.model.wire import INVALID, comparable, convert, to_plain_string
from tests.model.world import (
    MODES,
    take_until_fault,
    by_key,
    row_matches,
    group_by,
    get_values,
)

DAY = datetime.timedelta(hours=24)


def apply_line(world, rows, line):
    """Apply a line in place to rows indexed by a single-column primary key."""
    key = line.values[world.keys[line.push.table_name][0]]
    mode = line.push.push_mode
    if mode == "delete":
        rows.pop(key, None)
    elif key in rows and mode in ("update", "upsert"):
        rows[key].update(line.values)
    elif key not in rows and mode != "update":
        rows[key] = world.new_row(line)


def apply_lines(world, table, lines):
    rows = world.by_id(table)
    for line in lines:
        apply_line(world, rows, line)
    return rows


def apply_checked_pushes(world, table, pushes, violates_constraint):
    rows = world.by_id(table)
    for push, lines in pushes:
        for line in take_until_fault(lines):
            if violates_constraint(rows, line, not push.disable_constraints):
                break
            apply_line(world, rows, line)
    return list(rows.values())


class RowIndex:
    """Index for equality lookups on rows. Indexed columns must not be modified."""

    def __init__(self, rows):
        self.rows, self.indexes = rows, {}

    def __call__(self, values):
        columns = tuple(values)
        if columns not in self.indexes:
            self.indexes[columns] = group_by(
                self.rows, lambda row: comparable(get_values(row, columns))
            )
        return [
            row
            for row in self.indexes[columns].get(comparable([*values.values()]), [])
            if row_matches(row, values)
        ]


def push_insert(world):
    def violates_constraint(rows, line, enforce_fks):
        return (
            line.values["rental_id"] in rows
            or enforce_fks
            and world.is_orphan("rentals", line.values)
        )

    return apply_checked_pushes(
        world, "rentals", world.pushes("rentals", "insert"), violates_constraint
    )


def push_update(world):
    def violates_constraint(rows, line, enforce_fks):
        return (
            enforce_fks
            and line.values["member_id"] in rows
            and world.is_orphan("members", line.values)
        )

    return apply_checked_pushes(
        world,
        "members",
        world.pushes("members", "update", override=by_key),
        violates_constraint,
    )


def push_delete(world):
    paid_rental_ids = {row["rental_id"] for row in world.rows("payments")}

    def violates_constraint(rows, line, enforce_fks):
        return (
            enforce_fks
            and line.values["rental_id"] in rows
            and line.values["rental_id"] in paid_rental_ids
        )

    return apply_checked_pushes(
        world,
        "rentals",
        world.pushes("rentals", "delete", override=by_key),
        violates_constraint,
    )


def push_truncate(world):
    rows = world.rows("payments")
    for push, lines in world.pushes("payments", "truncate"):
        rows = []
        for line in take_until_fault(lines):
            if not push.disable_constraints and world.is_orphan(
                "payments", line.values
            ):
                break
            rows.append(world.new_row(line))
    return rows


def push_upsert(world):
    return apply_lines(
        world, "films", world.applied_lines("films", "upsert", override=by_key)
    ).values()


def push_dispatch(world):
    rows = world.by_id("members")
    for push, lines in world.pushes(
        "members", "insert", "update", "delete", "truncate", override=by_key
    ):
        if push.push_mode == "truncate":
            rows.clear()
        for line in take_until_fault(lines):
            apply_line(world, rows, line)
    return rows.values()


def _apply_updates(rows, lines):
    find_rows = RowIndex(rows)
    for line in lines:
        for row in find_rows(line.match):
            row.update(line.changes)
    return rows


def _apply_deletes(rows, lines):
    find_rows = RowIndex(rows)
    deleted_row_ids = {id(row) for line in lines for row in find_rows(line.match)}
    return [row for row in rows if id(row) not in deleted_row_ids]


def push_key_override_update(world):
    rows = [row | {"old_member_id": row["member_id"]} for row in world.rows("members")]
    _apply_updates(
        rows,
        world.applied_lines(
            "members", "update", override=lambda columns: columns == ("email",)
        ),
    )
    key_counts = Counter(row["member_id"] for row in rows)
    return [
        row
        | {"key_clash": row["member_id"] is None or key_counts[row["member_id"]] > 1}
        for row in rows
    ]


def push_key_override_delete(world):
    return _apply_deletes(
        world.rows("payments"),
        world.applied_lines(
            "payments", "delete", override=lambda columns: columns is not None
        ),
    )


def push_member_rental_deletes(world):
    return _apply_deletes(
        world.rows("rentals"),
        world.applied_lines(
            "rentals", "delete", override=lambda columns: columns is not None
        ),
    )


def push_copy_inserts(world):
    rows = {get_values(row, world.keys["copies"]): row for row in world.rows("copies")}
    for push, lines in world.pushes("copies", "insert"):
        for line in take_until_fault(lines):
            key = get_values(line.values, world.keys["copies"])
            if (
                key in rows
                or not push.disable_constraints
                and world.is_orphan("copies", line.values)
            ):
                break
            rows[key] = world.new_row(line)
    return rows.values()


def push_partial_key_update(world):
    return _apply_updates(
        world.rows("copies"), world.applied_lines("copies", "update", override=by_key)
    )


def push_partial_key_delete(world):
    return _apply_deletes(
        world.rows("copies"), world.applied_lines("copies", "delete", override=by_key)
    )


def push_all_or_nothing(world):
    pushes = world.pushes("rentals", "update", override=by_key)
    committed_lines = [
        line
        for _, lines in pushes
        if not any(line.fault for line in lines)
        for line in lines
    ]
    return apply_lines(world, "rentals", committed_lines).values()


def push_insert_quarantine(world):
    existing_keys = set(world.by_id("rentals"))
    for push, lines in world.pushes("rentals", "insert"):
        for line in lines:
            key = None if line.fault else line.values["rental_id"]
            if line.fault:
                outcome = line.fault
            elif not push.disable_constraints and world.is_orphan(
                "rentals", line.values
            ):
                outcome = "orphan"
            else:
                outcome = "duplicate_key" if key in existing_keys else "inserted"
                existing_keys.add(key)
            yield line.id | {"rental_id": key, "outcome": outcome}


def push_serial_transactions(world):
    existing_keys = set(world.by_id("rentals"))
    for push, lines in world.pushes("rentals", "insert"):
        outcome = "committed"
        failed_line_no = None
        new_keys = set()
        if invalid_line_nos := [line.line_no for line in lines if line.fault]:
            outcome = "bad_line"
            failed_line_no = invalid_line_nos[0]
        for line in [] if invalid_line_nos else lines:
            if (
                line.values["rental_id"] in existing_keys
                or line.values["rental_id"] in new_keys
            ):
                outcome = "key_conflict"
                failed_line_no = line.line_no
                break
            new_keys.add(line.values["rental_id"])
        new_keys = new_keys if outcome == "committed" else set()
        existing_keys |= new_keys
        yield {
            "push_id": push.push_id,
            "outcome": outcome,
            "failed_line": failed_line_no,
            "inserted_rows": len(new_keys),
        }


def push_resume(world):
    first_run_rows = apply_lines(
        world, "rentals", world.applied_lines("rentals", "update", override=by_key)
    )
    final_rows = apply_lines(
        world, "rentals", world.good_lines("rentals", "update", override=by_key)
    )
    return [
        row | {"resumed": row != first_run_rows[key]} for key, row in final_rows.items()
    ]


def push_net_changes(world):
    before = world.by_id("rentals")
    after = apply_lines(
        world,
        "rentals",
        world.applied_lines("rentals", "insert", "update", "delete", override=by_key),
    )
    for key in before | after:
        if key not in after:
            yield dict.fromkeys(before[key]) | {
                "rental_id": key,
                "net_mode": "delete",
                "changed_columns": None,
            }
        elif key not in before:
            yield after[key] | {"net_mode": "insert", "changed_columns": None}
        elif changed_columns := [
            name for name, value in before[key].items() if after[key][name] != value
        ]:
            yield after[key] | {
                "net_mode": "update",
                "changed_columns": ",".join(changed_columns),
            }


def push_keyless_top_up(world):
    columns = list(world.types["payments"])
    stored = Counter(get_values(row, columns) for row in world.rows("payments"))
    lines = world.applied_lines("payments", "insert")
    for row, pushed in Counter(
        get_values(world.new_row(line), columns) for line in lines
    ).items():
        counts = {
            "pushed_count": pushed,
            "stored_count": stored[row],
            "added_count": max(pushed - stored[row], 0),
        }
        yield dict(zip(columns, row, strict=True)) | counts


def conform_table(world):
    schema = world.types["films"]
    for _, lines in world.pushes("films", "insert", "upsert"):
        for line in lines:
            fields = line.fields or {}
            values = {
                name: convert(fields.get(name), type_name)
                for name, type_name in schema.items()
            }
            unknown = set(fields) - set(schema)
            invalid = {name for name, value in values.items() if value is INVALID}
            error = (
                "malformed"
                if line.fields is None
                else "unknown_field" if unknown else "bad_value" if invalid else None
            )
            yield line.id | values | dict.fromkeys(invalid) | {
                "error": error,
                "error_fields": ",".join(sorted(unknown | invalid)) or None,
            }


def parsed_lines_for_known_tables(world):
    return [
        line
        for line in world.all_lines
        if line.push and line.push.table_name in world.types and line.fields
    ]


def _fields_of_type(world, *type_names):
    for line in parsed_lines_for_known_tables(world):
        for name, raw_value in line.fields.items():
            type_name = world.types[line.push.table_name].get(name)
            if raw_value is not None and type_name in type_names:
                value = convert(raw_value, type_name)
                yield line.id | {"column_name": name}, raw_value, (
                    None if value is INVALID else value
                )


def conform_integers(world):
    for field_id, _, value in _fields_of_type(world, "smallint", "integer", "bigint"):
        yield field_id | {"is_valid": value is not None, "int_value": value}


def conform_timestamps(world):
    for field_id, _, value in _fields_of_type(world, "timestamp"):
        yield field_id | {"is_valid": value is not None, "ts_value": value}


def conform_dates(world):
    for field_id, raw_value, value in _fields_of_type(world, "date"):
        yield field_id | {
            "outcome": (
                "invalid"
                if value is None
                else "date" if len(raw_value) == 10 else "cut"
            ),
            "date_value": value,
        }


def schema_drift(world):
    def normalize(name):
        return re.sub("[^A-Za-z0-9]", "", name).lower()

    occurrences = [
        (line.push.table_name, name, line)
        for line in parsed_lines_for_known_tables(world)
        for name in line.fields
    ]
    for (table, name), group in group_by(occurrences, lambda item: item[:2]).items():
        if name not in world.types[table]:
            lines = [item[2] for item in group]
            yield {
                "table_name": table,
                "field_name": name,
                "line_count": len(lines),
                "push_count": len({line.push_id for line in lines}),
                "first_seen": min(line.read_at for line in lines),
                "last_seen": max(line.read_at for line in lines),
                "similar_column": next(
                    (
                        column
                        for column in world.types[table]
                        if normalize(column) == normalize(name)
                    ),
                    None,
                ),
            }


def oversize_values(world):
    for line in world.good_lines(None, "insert", "update", "truncate", "upsert"):
        for column in world.columns[line.push.table_name]:
            value = line.values.get(column["column_name"])
            max_length = column["column_size"]
            if (
                column["type_name"] == "varchar"
                and value
                and max_length
                and len(value) > max_length
            ):
                column_metadata = {
                    name: column[name]
                    for name in ("table_name", "column_name", "column_size")
                }
                yield line.id | column_metadata | {"value_length": len(value)}


def push_validate(world):
    for push, lines in world.pushes():
        invalid_lines = [line for line in lines if line.fault]
        is_refused = push.table_name not in world.types or push.push_mode not in MODES
        yield {
            "push_id": push.push_id,
            "verdict": (
                "refused" if is_refused else "stopped" if invalid_lines else "ok"
            ),
            "line_count": len(lines),
            "bad_lines": len(invalid_lines),
            "first_bad_line": invalid_lines[0].line_no if invalid_lines else None,
            "first_fault": invalid_lines[0].fault if invalid_lines else None,
            "applied_lines": len(list(take_until_fault(lines))),
        }


def row_exists(world):
    rows = world.by_id("members")
    for line in world.good_lines(
        "members", "insert", "update", "upsert", override=by_key
    ):
        row = rows.get(line.values["member_id"])
        yield line.id | {
            "key_exists": row is not None,
            "row_exists": row is not None and row_matches(row, line.values),
        }


def push_counts(world):
    find_rows = RowIndex(world.rows("copies"))
    deleted_row_ids = set()
    for push, lines in world.pushes("copies", "update", "delete", override=by_key):
        affected = []
        for line in take_until_fault(lines):
            matched_row_ids = set(map(id, find_rows(line.match))) - deleted_row_ids
            affected.append(len(matched_row_ids))
            if push.push_mode == "delete":
                deleted_row_ids |= matched_row_ids
        counts = {
            "applied_lines": len(affected),
            "affected_rows": sum(affected),
            "unmatched_lines": affected.count(0),
        }
        yield {"push_id": push.push_id, "push_mode": push.push_mode} | counts


def push_constraint_violations(world):
    lines = world.good_lines(None, "insert")
    pushed_keys = [
        (
            line.push.table_name,
            get_values(line.values, world.keys[line.push.table_name]),
        )
        for line in lines
    ]
    all_pushed_keys = set(pushed_keys)
    seen_keys = set()
    for line, pushed_key in zip(lines, pushed_keys, strict=True):
        seen_keys.add(pushed_key)
        for fk in world.relations:
            key = get_values(line.values, fk.child_keys)
            parent_exists = (
                key in world.stored_keys[fk.parent] or (fk.parent, key) in seen_keys
            )
            if (
                fk.child == line.push.table_name
                and None not in key
                and not parent_exists
            ):
                yield line.id | {
                    "fk_name": fk.name,
                    "parent_key": ",".join(map(str, key)),
                    "parent_comes_later": (fk.parent, key) in all_pushed_keys,
                    "enforced": not line.push.disable_constraints,
                }


def push_waves(world):
    last_wave_by_key = {}
    for push, lines in world.pushes(
        "rentals", "insert", "update", "delete", override=by_key
    ):
        keys = {line.values["rental_id"] for line in take_until_fault(lines)} - {None}
        wave = 1 + max((last_wave_by_key.get(key, 0) for key in keys), default=0)
        last_wave_by_key.update(dict.fromkeys(keys, wave))
        yield {"push_id": push.push_id, "key_count": len(keys), "wave": wave}


def _member_updates(world):
    members = world.by_id("members")
    return [
        line
        for line in world.applied_lines("members", "update", override=by_key)
        if line.values["member_id"] in members
    ]


def _member_versions(world):
    versions = {key: [(None, row)] for key, row in world.by_id("members").items()}
    for line in _member_updates(world):
        history = versions[line.values["member_id"]]
        if history[-1][1] | line.values != history[-1][1]:
            history.append((line.push.received_at, history[-1][1] | line.values))
    return versions


def row_history(world):
    for versions in _member_versions(world).values():
        for version_no, ((valid_from, row), (valid_to, _)) in enumerate(
            pairwise([*versions, (None, None)])
        ):
            yield row | {
                "version_no": version_no,
                "valid_from": valid_from,
                "valid_to": valid_to,
            }


def push_undo_log(world):
    rows = world.by_id("members")
    by_push_and_member = group_by(
        _member_updates(world), lambda line: (line.push_id, line.values["member_id"])
    )
    for (push_id, key), lines in by_push_and_member.items():
        before = dict(rows[key])
        for line in lines:
            rows[key].update(line.values)
        for name, value in rows[key].items():
            if value != before[name]:
                values = {
                    "old_value": to_plain_string(before[name]),
                    "new_value": to_plain_string(value),
                }
                yield {
                    "push_id": push_id,
                    "member_id": key,
                    "column_name": name,
                } | values


def push_lost_updates(world):
    last_writes = {}
    for line in _member_updates(world):
        for name, value in line.changes.items():
            key = line.values["member_id"]
            previous_write, last_writes[key, name] = (
                last_writes.get((key, name), line),
                line,
            )
            within_window = (
                line.push.received_at - previous_write.push.received_at <= DAY
            )
            if (
                previous_write.push_id != line.push_id
                and within_window
                and previous_write.values[name] != value
            ):
                yield line.id | {
                    "member_id": key,
                    "column_name": name,
                    "lost_push_id": previous_write.push_id,
                    "lost_line_no": previous_write.line_no,
                }


def pull_as_of(world):
    versions = _member_versions(world)
    for pull in world.pulls:
        if (
            pull.table_name == "members"
            and pull.verdict == "ok"
            and list(pull.values) == ["member_id"]
        ):
            history = [
                row
                for valid_from, row in versions.get(pull.values["member_id"], [])
                if valid_from is None or valid_from <= pull.received_at
            ]
            if history:
                yield {"pull_id": pull.pull_id} | history[-1]


def stream_push_update(world):
    return apply_lines(
        world, "members", world.good_lines("members", "update", override=by_key)
    ).values()


def stream_mixed_modes(world):
    lines = world.good_lines("members", "upsert", "update", "delete", override=by_key)
    return apply_lines(world, "members", lines).values()


def stream_insert_once(world):
    return world.rows("payments") + [
        world.new_row(line) for line in world.good_lines("payments", "insert")
    ]


def stream_truncate_reload(world):
    rows = world.rows("payments")
    for _, lines in world.pushes("payments", "truncate"):
        rows = [world.new_row(line) for line in lines if not line.fault]
    return rows


def replay_payment_requests(world):
    """Return all payments, tagged with the pushes that inserted and deleted them, and the unapplied lines."""
    rows = [
        row | {"added_by": None, "removed_by": None} for row in world.rows("payments")
    ]
    unapplied = []

    def soft_delete(push, values):
        for row in rows:
            if row["removed_by"] is None and row_matches(row, values):
                row["removed_by"] = push.push_id

    for push, lines in world.pushes("payments", "insert", "delete", "truncate"):
        if push.push_mode == "truncate":
            soft_delete(push, {})
        skip_reason = None
        enforce_fks = push.push_mode != "delete" and not push.disable_constraints
        for line in lines:
            fault = line.fault or (
                "orphan"
                if enforce_fks and world.is_orphan("payments", line.values)
                else skip_reason
            )
            if fault:
                unapplied.append(line.id | {"reason": fault})
                skip_reason = "push_stopped"
            elif push.push_mode == "delete":
                soft_delete(push, line.match)
            else:
                rows.append(
                    world.new_row(line) | {"added_by": push.push_id, "removed_by": None}
                )
    return rows, unapplied


def stream_push_requests(world):
    return replay_payment_requests(world)[0]


def stream_route_lines(world):
    def get_route(line):
        return (
            ("quarantine", line.fault)
            if line.fault
            else (line.push.table_name, line.push.push_mode)
        )

    for (destination, category), lines in group_by(world.all_lines, get_route).items():
        counts = {
            "line_count": len(lines),
            "push_count": len({line.push_id for line in lines}),
        }
        yield {"destination": destination, "category": category} | counts


def stream_hourly_rates(world):
    def get_group_key(line):
        table = (
            line.push.table_name
            if line.push and line.push.table_name in world.types
            else "unknown"
        )
        return line.read_at.replace(minute=0, second=0, microsecond=0), table

    for (hour, table), lines in group_by(world.all_lines, get_group_key).items():
        yield {
            "hour_start": hour,
            "table_name": table,
            "line_count": len(lines),
            "bad_lines": sum(line.fault is not None for line in lines),
            "byte_count": sum(len(line.line_text.encode()) for line in lines),
        }


def stream_push_progress(world):
    for push_id, rows in group_by(
        world.rows("push_lines"), lambda row: row["push_id"]
    ).items():
        line_nos = {row["line_no"] for row in rows}
        yield {
            "push_id": push_id,
            "line_count": len(line_nos),
            "redelivered_rows": len(rows) - len(line_nos),
            "highest_line": max(line_nos),
            "resume_at": next(
                line_no for line_no in count(1) if line_no not in line_nos
            ),
            "last_read_at": max(row["read_at"] for row in rows),
        }


def stream_hold_children(world):
    stored_rentals = world.by_id("rentals")
    parents = group_by(
        world.good_lines("rentals", "insert"), lambda line: line.values["rental_id"]
    )
    for line in world.good_lines("payments", "insert"):
        if (key := line.values.get("rental_id")) is not None:
            parent_read_at = min(
                (parent.read_at for parent in parents[key]),
                default=datetime.datetime.max,
            )
            if key in stored_rentals or parent_read_at <= line.read_at:
                outcome, released_at = "ready", line.read_at
            else:
                outcome, released_at = (
                    ("waited", parent_read_at)
                    if parent_read_at <= line.read_at + DAY
                    else ("expired", None)
                )
            yield line.id | {
                "rental_id": key,
                "outcome": outcome,
                "released_at": released_at,
            }
