"""Database abstraction used by the operators: a catalog and one DataFrame per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.errors import RequestError
from rowferry.functions.sql import column_refs
from rowferry.model import Catalog, TableSpec
from rowferry.sources.catalog import COLUMNS_SCHEMA, RELATIONS_SCHEMA, read_catalog
from rowferry.sources.storage import SharedPath

PARQUET_SUFFIX = ".parquet"


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return ``<folder>/<name>.parquet`` if it exists, else ``<folder>/<name>``, so job outputs can serve as inputs."""
    path = f"{folder.rstrip('/')}/{name}"
    return (
        path + PARQUET_SUFFIX
        if SharedPath(spark, path + PARQUET_SUFFIX).exists()
        else path
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table from a file or directory. Passing ``schema`` avoids inferring it from file footers."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(spark, folder, name))


@dataclass(frozen=True)
class Database:
    """An immutable database snapshot. Operators return new tables instead of modifying it."""

    spark: SparkSession
    catalog: Catalog
    reader: Callable[[TableSpec], DataFrame]

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        catalog: Catalog | None = None,
        schema: str | None = None,
    ) -> Database:
        """Create a database from the Parquet tables in ``folder``, or in its ``schema`` subdirectory.

        If ``catalog`` is omitted, it is read from the ``catalog_columns`` and ``catalog_relations``
        tables. If those are absent, it is inferred from the Parquet schemas, with no keys.
        """
        folder = f"{folder.rstrip('/')}/{schema}" if schema else folder
        catalog = catalog or _infer_catalog(spark, folder)
        return cls(
            spark,
            catalog,
            lambda table: read_table(spark, folder, table.name, table.schema),
        )

    @classmethod
    def in_spark_catalog(
        cls, spark: SparkSession, catalog: Catalog, schema: str | None = None
    ) -> Database:
        """Create a database from Spark catalog tables in ``schema``, defaulting to the session's current schema."""
        namespace = schema.split(".") if schema else []
        return cls(
            spark,
            catalog,
            lambda table: spark.table(".".join(column_refs([*namespace, table.name]))),
        )

    def read(self, name: str) -> DataFrame:
        return self.reader(self.catalog.table(name))

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Database:
        """Return a new snapshot with the given tables replaced."""
        tables = dict(tables)
        return Database(
            self.spark,
            self.catalog,
            lambda table: (
                tables[table.name] if table.name in tables else self.reader(table)
            ),
        )

    def with_folder(self, folder: str) -> Database:
        """Return a new snapshot in which the tables a job wrote to ``folder`` replace the current ones."""
        output_names = SharedPath(self.spark, folder).child_names()
        changed_tables = [
            table for table in self.catalog.tables if table.name in output_names
        ]
        if not changed_tables:
            raise RequestError(f"no tables in {folder}")
        return self.with_tables(
            {
                spec.name: read_table(self.spark, folder, spec.name, spec.schema)
                for spec in changed_tables
            }
        )


def _infer_catalog(spark: SparkSession, folder: str) -> Catalog:
    if SharedPath(spark, table_path(spark, folder, "catalog_columns")).exists():
        return read_catalog(
            read_table(spark, folder, "catalog_columns", COLUMNS_SCHEMA),
            read_table(spark, folder, "catalog_relations", RELATIONS_SCHEMA),
        )
    names = [
        name.removesuffix(PARQUET_SUFFIX)
        for name in SharedPath(spark, folder).child_names()
        if name.endswith(PARQUET_SUFFIX)
    ]
    if not names:
        raise RequestError(f"no tables in {folder}")
    return Catalog(
        tuple(
            TableSpec.from_schema(name, read_table(spark, folder, name).schema)
            for name in names
        )
    )
