"""Test tables small enough to compute expected results by hand."""

from rowferry import Catalog, ColumnSpec, Database, Relation, TableSpec
from tests.support import create_df


def table(name, keys=(), **column_types):
    return TableSpec(
        name,
        tuple(
            ColumnSpec.of(column, type_name)
            for column, type_name in column_types.items()
        ),
        tuple(keys),
    )


ITEM = TableSpec(
    "item",
    (
        ColumnSpec.of("id", "integer"),
        ColumnSpec.of("name", "varchar"),
        ColumnSpec.of("qty", "smallint", default=1),
    ),
    keys=("id",),
)
ITEMS = [(1, "a", 10), (2, "b", 20), (3, None, 20)]

# The composite key of shelf is not in column order. Box 2 is an orphan although its site and slot each exist.
SHELF = table("shelf", ["site", "slot"], slot="integer", site="integer", note="varchar")
BOX = table("box", ["id"], id="integer", site="integer", slot="integer")
TAG = table("tag", ["id"], id="integer", box_id="integer", parent_id="integer")
ROWS_BY_TABLE = {
    ITEM: ITEMS,
    SHELF: [(1, 1, "p"), (2, 1, "q"), (1, 2, "r")],
    BOX: [(1, 1, 1), (2, 2, 2), (3, None, 1)],
    TAG: [(1, 1, None), (2, 1, 1)],
}
RELATIONS = (
    Relation("box_shelf", "shelf", ("site", "slot"), "box", ("site", "slot")),
    Relation("tag_box", "box", ("id",), "tag", ("box_id",)),
    Relation("tag_parent", "tag", ("id",), "tag", ("parent_id",)),
)

# Each case is (mode, match columns, input lines, expected item rows).
ITEM_PUSH_CASES = [
    (
        "insert",
        None,
        ['{"id":4}', '{"id":5,"qty":null}'],
        [*ITEMS, (4, None, 1), (5, None, None)],
    ),
    (
        "update",
        None,
        ['{"id":1,"name":"x","qty":5}', '{"id":1,"name":null}', '{"id":9,"qty":0}'],
        [(1, None, 5), *ITEMS[1:]],
    ),
    (
        "update",
        ["qty"],
        ['{"qty":20,"name":"z"}'],
        [(1, "a", 10), (2, "z", 20), (3, "z", 20)],
    ),
    (
        "update",
        ["name"],
        ['{"name":"a","id":"0x10"}', '{"name":null,"qty":0}'],
        [*ITEMS[1:], (16, "a", 10)],
    ),
    (
        "delete",
        None,
        ['{"id":2,"name":7,"other":1}', '{"id":2}', '{"id":null}'],
        [(1, "a", 10), (3, None, 20)],
    ),
    ("delete", ["qty"], ['{"qty":"024"}'], [(1, "a", 10)]),
    ("truncate", None, ['{"id":7,"name":""}'], [(7, "", 1)]),
    ("truncate", None, [], []),
    (
        "upsert",
        None,
        ['{"id":1,"qty":0}', '{"id":4,"name":"d"}', '{"id":4,"qty":2}', '{"id":5}'],
        [(1, "a", 0), *ITEMS[1:], (4, "d", 2), (5, None, 1)],
    ),
]


def create_database(spark, rows_by_table, relations=()):
    dfs = {
        spec: create_df(spark, rows, spec.schema)
        for spec, rows in rows_by_table.items()
    }
    return Database(spark, Catalog(tuple(rows_by_table), tuple(relations)), dfs.get)


def create_lines_df(spark, lines):
    return create_df(spark, enumerate(lines, 1), "line_no bigint, line_text string")
