"""Apply a change set to a table, with the same result as applying its lines sequentially.

Lines are first aggregated to one row per join key. Spark runs a partial aggregation before the
shuffle, so a hot key with a third of all lines costs no more than any other. The table is then joined
to each aggregated row once, and is not shuffled at all if those rows are few enough to broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from rowferry.errors import RequestError
from rowferry.functions.sql import (
    column_refs_by_name,
    key_from_columns,
    alias_expressions,
    pack_struct,
    quote_identifier,
    column_refs,
    string_array,
    struct_of,
)
from rowferry.model import TableSpec
from rowferry.operators.changes import ChangeSet, inserted_values, column_write
from rowferry.operators.frames import (
    with_match_flag,
    select_non_null_keys,
    look_up,
    aggregate_by,
    union_all,
)
from rowferry.operators.lines import mode_in
from rowferry.operators.ordering import KeyedWindow
from rowferry.sources.storage import materialize

CREATES_ROW = mode_in("insert", "truncate", "upsert")
WRITES_CELLS = mode_in("update", "upsert")
COPIES_PER_TASK = 100_000


def last_writes_expr(table: TableSpec, columns: Iterable[str]) -> str:
    """Build an aggregate over lines that returns a struct with the latest ``column_write`` for each column."""
    return _last_writes_struct(
        table,
        {name: f"IF({WRITES_CELLS}, {column_write(name)}, NULL)" for name in columns},
    )


def _last_writes_struct(table: TableSpec, writes: Mapping[str, str]) -> str:
    def last_write_agg(name: str, write: str) -> str:
        # max() shuffles half as much data as max_by(), but types that contain a map are not orderable in Spark.
        return (
            f"max_by({write}, {write}.seq)"
            if "map<" in table.types[name].simpleString()
            else f"max({write})"
        )

    return struct_of(
        {name: last_write_agg(name, write) for name, write in writes.items()}
    )


def overwrite_expr(current_value: str, write: str, after_seq: str | None = None) -> str:
    """Build an expression that overwrites ``current_value`` with the value of a non-null ``write``.

    If ``after_seq`` is given and not null, the write only applies if its ``seq`` is greater.
    """
    should_overwrite = f"{write} IS NOT NULL" + (
        f" AND ({after_seq} IS NULL OR {write}.seq > {after_seq})" if after_seq else ""
    )
    return f"IF({should_overwrite}, {write}.value, {current_value})"


def insert(target_df: DataFrame, changes: ChangeSet) -> DataFrame:
    return target_df.unionByName(changes.new_rows())


def delete(target_df: DataFrame, changes: ChangeSet) -> DataFrame:
    """Delete every row that matches a line on all the match columns that the line supplies."""
    for match_columns in changes.match_sets():
        target_df = look_up(
            target_df,
            key_from_columns(match_columns),
            changes.matching_on(match_columns).select("_key").distinct(),
            "left_anti",
        )
    return target_df


def update(target_df: DataFrame, changes: ChangeSet) -> DataFrame:
    """Update matching rows with each line's supplied non-match columns, using last-write-wins per column.

    Lines may match on different columns, such as parts of a composite key, and the match columns need
    not be unique. Extra columns in ``target_df`` pass through unchanged.
    """
    joined_df, writes = join_latest_writes(target_df, changes, changes.match_sets())
    updated_exprs = {
        name: overwrite_expr(quote_identifier(name), write)
        for name, write in writes.items()
    }
    return joined_df.selectExpr(
        *alias_expressions(column_refs_by_name(target_df.columns) | updated_exprs)
    )


def join_latest_writes(
    df: DataFrame, changes: ChangeSet, match_sets: Sequence[list[str]]
) -> tuple[DataFrame, dict[str, str]]:
    """Join rows to their matching updates. Return the joined DataFrame and each column's latest-write expression."""
    _require_stable_matches(changes, match_sets)
    candidate_writes = defaultdict(list)
    for index, match_columns in enumerate(match_sets):
        update_columns = [
            name for name in changes.table.names if name not in match_columns
        ]
        latest_writes_df = aggregate_by(
            changes.matching_on(match_columns),
            ["_key"],
            **{f"_writes{index}": last_writes_expr(changes.table, update_columns)},
        )
        df = look_up(df, key_from_columns(match_columns), latest_writes_df)
        for name in update_columns:
            candidate_writes[name].append(f"_writes{index}.{quote_identifier(name)}")
    return df, {
        name: _latest_write_expr(writes) for name, writes in candidate_writes.items()
    }


def _latest_write_expr(writes: Sequence[str]) -> str:
    if len(writes) == 1:
        return writes[0]
    seq_refs = ", ".join(f"{write}.seq" for write in writes)
    return f"CASE greatest({seq_refs}) {' '.join(f'WHEN {write}.seq THEN {write}' for write in writes)} END"


def _require_stable_matches(
    changes: ChangeSet, match_sets: Sequence[list[str]]
) -> None:
    """Raise ``RequestError`` if one line updates a column that another matches on, as they cannot be aggregated."""
    if len(match_sets) > 1:
        all_match_columns = string_array(
            {name for match_columns in match_sets for name in match_columns}
        )
        if (
            not changes.applied()
            .where(
                f"arrays_overlap(array_except(supplied, match_on), {all_match_columns})"
            )
            .isEmpty()
        ):
            raise RequestError(
                "some lines change columns that others match on; apply those pushes one after another"
            )


def aggregate_effects(changes: ChangeSet) -> DataFrame:
    """Return the latest delete and column writes per ``_key``, regardless of arrival order or duplicate lines."""
    writes = last_writes_expr(
        changes.table, changes.table.non_keys or changes.table.keys
    )
    return aggregate_by(
        changes.keyed(),
        ["_key"],
        _deleted_at="max(IF(push_mode = 'delete', seq, NULL))",
        _writes=writes,
    )


def merge_effects(effects_df: DataFrame, table: TableSpec) -> DataFrame:
    """Merge the ``aggregate_effects`` results of several change sets, as if their lines were aggregated together."""
    writes = _last_writes_struct(
        table, column_refs_by_name(table.non_keys or table.keys, "_writes")
    )
    return aggregate_by(
        effects_df, ["_key"], _deleted_at="max(_deleted_at)", _writes=writes
    )


def get_insert_candidates(changes: ChangeSet) -> DataFrame:
    """Return the lines that may insert a row, with ``_key``, ``seq`` and the full row as ``data``."""
    row_struct = struct_of(inserted_values(changes.table))
    return (
        changes.keyed()
        .where(CREATES_ROW)
        .selectExpr("_key", "seq", f"{row_struct} AS data")
    )


def apply_in_order(target_df: DataFrame, changes: ChangeSet) -> DataFrame:
    """Apply inserts, upserts, updates and deletes by primary key, as if they ran sequentially.

    Inserts of an existing key are skipped, and updates and deletes of a missing key are no-ops.
    """
    return apply_effects(
        target_df,
        aggregate_effects(changes),
        get_insert_candidates(changes),
        changes.table,
    )


def apply_effects(
    target_df: DataFrame,
    effects_df: DataFrame,
    insert_candidates_df: DataFrame,
    table: TableSpec,
) -> DataFrame:
    """Apply the results of ``aggregate_effects`` and ``get_insert_candidates`` to the target table.

    No per-line state is needed. An existing row is retained if it was never deleted. Otherwise the row
    comes from the first insert candidate after the last delete. Later writes are applied in both cases.
    """
    retained_df = look_up(target_df, key_from_columns(table.keys), effects_df).where(
        "_deleted_at IS NULL"
    )
    updated_df = retained_df.selectExpr(*_updated_column_exprs(table))

    eligible_df = look_up(
        insert_candidates_df, "_key", effects_df.select("_key", "_deleted_at"), "inner"
    )
    eligible_df = eligible_df.where("_deleted_at IS NULL OR seq > _deleted_at")
    first_inserts_df = aggregate_by(
        eligible_df, ["_key"], _birth="min_by(struct(seq, data), seq)"
    ).join(effects_df, "_key")
    first_inserts_df = with_match_flag(
        first_inserts_df, "_key", select_non_null_keys(target_df, table.keys), "_stored"
    )
    inserted_df = first_inserts_df.where("NOT _stored OR _deleted_at IS NOT NULL")
    return updated_df.unionByName(
        inserted_df.selectExpr(
            *_updated_column_exprs(table, "_birth.data", "_birth.seq")
        )
    )


def _updated_column_exprs(
    table: TableSpec, row_struct: str | None = None, after_seq: str | None = None
) -> list[str]:
    column_exprs = column_refs_by_name(table.names, row_struct)
    return alias_expressions(
        column_exprs
        | {
            name: overwrite_expr(
                column_exprs[name], f"_writes.{quote_identifier(name)}", after_seq
            )
            for name in table.non_keys
        }
    )


def skip_existing_inserts(target_df: DataFrame, changes: ChangeSet) -> ChangeSet:
    """Flag inserts as ``duplicate_key`` if their key already exists at that point in a mixed-mode change set.

    A key always exists after an insert or upsert, whether or not that line added it, and never after a
    delete. Only the previous such line matters, so only the key, sequence and mode columns are sorted.
    """
    key = key_from_columns(changes.table.keys, "data")
    non_updates_df = changes.applied().where(
        f"push_mode <> 'update' AND {key} IS NOT NULL"
    )
    window = KeyedWindow.of(
        non_updates_df.selectExpr(f"{key} AS _key", "seq", "push_mode"),
        ["_key"],
        ["seq"],
    )
    inserts_df = window.previous(_existed="push_mode <> 'delete'").rows.where(
        mode_in("insert", "truncate")
    )
    inserts_df = with_match_flag(
        inserts_df,
        "_key",
        select_non_null_keys(target_df, changes.table.keys),
        "_stored",
    )
    duplicates_df = materialize(
        select_non_null_keys(
            inserts_df.where("coalesce(_existed, _stored)"), ["seq"]
        ).distinct()
    )
    return changes.failing(
        "duplicate_key",
        "_repeats",
        with_match_flag(changes.lines, "seq", duplicates_df, "_repeats"),
    )


def count_missing_copies(target_df: DataFrame, changes: ChangeSet) -> DataFrame:
    """Return a keyless table's distinct pushed rows with ``pushed_count``, ``stored_count`` and ``added_count``."""
    columns = changes.table.names
    pushed_counts_df = aggregate_by(
        changes.new_rows().selectExpr(f"{pack_struct(columns)} AS _key"),
        ["_key"],
        pushed_count="count(*)",
    )
    existing_df = look_up(
        target_df, pack_struct(columns), pushed_counts_df, "left_semi"
    ).selectExpr(f"{pack_struct(columns)} AS _key")
    counts_df = pushed_counts_df.join(
        aggregate_by(existing_df, ["_key"], held="count(*)"), "_key", "left"
    )
    return counts_df.selectExpr(
        "_key.*",
        "pushed_count",
        "coalesce(held, 0) AS stored_count",
        "greatest(pushed_count - coalesce(held, 0), 0) AS added_count",
    )


def append_missing_copies(
    target_df: DataFrame,
    missing_counts_df: DataFrame,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Append the copies reported by ``count_missing_copies``, splitting large copy counts across tasks."""
    columns = column_refs(target_df.columns)
    batches_df = missing_counts_df.where("added_count > 0").selectExpr(
        "*", f"explode(sequence(0L, added_count - 1, {copies_per_task}L)) AS _made"
    )
    copies_df = batches_df.repartition(*columns, "_made").selectExpr(
        *columns,
        f"explode(sequence(1L, least(added_count - _made, {copies_per_task}L))) AS _copy",
    )
    return union_all([target_df, copies_df.drop("_copy")])
