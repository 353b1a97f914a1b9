"""Reference implementations of the column profiling jobs, computed one value at a time."""

from collections import Counter
from itertools import combinations

from tests.model.wire import INTEGER_BITS, to_plain_string
from tests.model.world import get_values


def column_profile(world):
    for table, rows in world.database().items():
        for column, data_type in world.types[table].items():
            values = [row[column] for row in rows if row[column] is not None]
            orderable_values = (
                values
                if data_type in (*INTEGER_BITS, "date", "timestamp")
                or data_type.startswith("decimal")
                else []
            )
            yield {
                "table_name": table,
                "column_name": column,
                "row_count": len(rows),
                "null_count": len(rows) - len(values),
                "min_value": to_plain_string(min(orderable_values, default=None)),
                "max_value": to_plain_string(max(orderable_values, default=None)),
                "max_length": max(
                    (
                        len(value)
                        for value in values
                        if isinstance(value, str | bytes | tuple)
                    ),
                    default=None,
                ),
            }


def count_rows_by_key(rows, key_columns):
    return Counter(
        key for row in rows if None not in (key := get_values(row, key_columns))
    )


def override_key_audit(world):
    push_counts = Counter(
        (
            push.table_name,
            tuple(
                column
                for column in world.types[push.table_name]
                if column in push.key_override
            ),
        )
        for push in world.requests.values()
        if push.key_override
        and set(push.key_override) <= set(world.types.get(push.table_name, ()))
    )
    for (table, key_columns), push_count in push_counts.items():
        rows = world.rows(table)
        counts = count_rows_by_key(rows, key_columns).values()
        yield {
            "table_name": table,
            "match_columns": ",".join(key_columns),
            "push_count": push_count,
            "null_rows": len(rows) - sum(counts),
            "distinct_values": len(counts),
            "shared_values": sum(count > 1 for count in counts),
            "max_rows": max(counts, default=0),
        }


def discover_keys(world):
    for table in ("copies", "members", "rentals", "payments"):
        rows, columns = world.rows(table), list(world.types[table])
        for key_size in (1, 2):
            distinct_counts = {
                candidate: len(count_rows_by_key(rows, candidate))
                for candidate in combinations(columns, key_size)
            }
            likely_keys = {
                candidate: count
                for candidate, count in distinct_counts.items()
                if count and 10 * count >= 9 * len(rows)
            }
            columns = [column for column in columns if (column,) not in likely_keys]
            for candidate, count in likely_keys.items():
                stats = {
                    "row_count": len(rows),
                    "distinct_values": count,
                    "is_key": count == len(rows),
                }
                yield {"table_name": table, "key_columns": ",".join(candidate)} | stats
