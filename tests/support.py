"""Helpers shared by the tests."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.model.wire import comparable

# Simulate cluster-scale data: disable automatic broadcast joins and keep multiple partitions after each shuffle.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.caseSensitive": "true",
}
# Maps each input dataset fixture to the Spark settings that jobs run with.
SCENARIO_CONFS = {
    "sample": {},
    "odd": NON_DEFAULT_CONF,
    "odd_scattered": FORCE_SHUFFLE_CONF,
    "empty": {},
}


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_sample_dir(scale="sf0.001"):
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts or tuples, using a Spark schema or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame as sorted tuples for comparison with hand-written expected rows."""
    rows = [comparable(list(row.values())) for row in collect_records(df)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected):
    """Compare two collections of dicts as multisets."""
    actual_counts, expected_counts = (
        Counter(comparable(sorted(row.items())) for row in rows)
        for rows in (actual, expected)
    )
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:2]}\n{len(missing)} missing: {missing[:2]}"


def run_duckdb_query(directory, query):
    """Run a DuckDB query against the Parquet tables in a directory and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def read_text_lines(directory):
    files = sorted(path for path in Path(directory).rglob("part-*"))
    return [line for path in files for line in path.read_text("utf-8").split("\n")[:-1]]


def read_json_lines(directory):
    return [json.loads(line) for line in read_text_lines(directory)]


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        node_type = plan.getClass().getSimpleName()
        children = plan.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(plan.plan())
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df):
    """Execute a DataFrame and return the number of rows scanned. The plan must not contain shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
