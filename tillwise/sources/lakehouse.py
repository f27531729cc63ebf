"""The bronze, silver and gold layers: catalog namespaces of Parquet tables and views."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwise.sources.workspace import (
    SCHEMA_FILE,
    get_application_folder,
    list_names,
    qualify_path,
    read_file,
    validate_overwrite_target,
    write_file,
)

ROOT_SETTING = "spark.tillwise.lakehouse"
NAMESPACES_SETTING = "spark.tillwise.namespaces"
NAMESPACES = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Layer:
    """A catalog namespace that stores each table in a folder of the same name under ``location``.

    Tables are external (created with an explicit path), so files left by an interrupted run never
    block the next one, and a session without a metastore can discover tables from earlier sessions.
    """

    spark: SparkSession
    namespace: str
    location: str

    def name(self, table: str) -> str:
        """Return the quoted, namespace-qualified SQL name of a table or view."""
        return f"`{self.namespace}`.`{table}`"

    def exists(self, table: str) -> bool:
        """Check whether a table exists, registering it in the catalog if found only in storage."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        entries = list_names(self.spark, self._path(table))
        if "_SUCCESS" not in entries:
            return False
        if layout := self._layout(table):
            schema, partition_cols = layout
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({schema.toDDL()}) USING parquet"
                f" PARTITIONED BY (`{'`, `'.join(partition_cols)}`) LOCATION {{path}}",
                path=self._path(table),
            )
        else:
            self.spark.catalog.createTable(
                self.name(table), self._path(table), "parquet"
            )
        if any("=" in name for name in entries):
            self.spark.catalog.recoverPartitions(self.name(table))
        return True

    def discover(self) -> list[str]:
        """Register all stored tables in the catalog and return their names."""
        entries = list_names(self.spark, self.location)
        return [
            table for table in entries if table.isidentifier() and self.exists(table)
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table or view, preserving the column order it was written with."""
        if not self.exists(table):
            raise LookupError(f"{self.namespace}.{table} has not been built yet")
        df = self.spark.table(self.name(table))
        layout = self._layout(table)
        return df.select(layout[0].names) if layout else df

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table.

        Rows are rebalanced by the partition columns to avoid small files. Spark still splits large
        partitions across tasks.
        """
        path = self._path(table)
        validate_overwrite_target(self.spark, path)
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = (
            output_df.write.format("parquet")
            .mode("overwrite")
            .partitionBy(*partition_by)
        )
        writer.saveAsTable(self.name(table), path=path, partitionOverwriteMode="static")
        if partition_by:
            layout = json.dumps([df.schema.jsonValue(), list(partition_by)])
            write_file(self.spark, f"{path}/{SCHEMA_FILE}", layout.encode())
        return self.read(table)

    def replace_rows(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with schema evolution: add new columns and null-fill missing ones."""
        if self.exists(table):
            missing_fields = [
                field
                for field in self.read(table).schema
                if field.name not in df.columns
            ]
            df = df.withColumns(
                {field.name: lit(None).cast(field.dataType) for field in missing_fields}
            )
        return self.replace(table, df)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        name = self.name(table)
        if not self.exists(table):
            self.spark.catalog.createTable(
                name, self._path(table), "parquet", df.schema
            )
        df.write.format("parquet").mode("append").saveAsTable(name)

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")
        return self.spark.table(self.name(view))

    def _path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def _layout(self, table: str) -> tuple[StructType, list[str]] | None:
        """Return the schema and partition columns from a table's schema file, if it has one."""
        if content := read_file(self.spark, f"{self._path(table)}/{SCHEMA_FILE}"):
            schema_json, partition_cols = json.loads(content)
            return StructType.fromJson(schema_json), partition_cols
        return None


@dataclass(frozen=True)
class Lakehouse:
    """Bronze holds typed records, silver modelled baskets, and gold metrics and model output."""

    spark: SparkSession
    root: str
    bronze: Layer
    silver: Layer
    gold: Layer


def open_lakehouse(
    spark: SparkSession,
    root: str | None = None,
    namespaces: Sequence[str] | None = None,
) -> Lakehouse:
    """Open the lakehouse under ``root``, creating its three namespaces if they are missing.

    ``root`` defaults to the session's ``spark.tillwise.lakehouse``, falling back to an
    application-specific folder. ``namespaces`` defaults to ``spark.tillwise.namespaces``. Each
    namespace is bound to one root, so lakehouses that share a catalog need distinct namespaces.
    """
    namespaces = namespaces or spark.conf.get(
        NAMESPACES_SETTING, ",".join(NAMESPACES)
    ).split(",")
    root = root or spark.conf.get(ROOT_SETTING, None) or _get_default_root(spark)
    root = qualify_path(spark, root)
    layers = [
        Layer(spark, namespace, f"{root}/{namespace}") for namespace in namespaces
    ]
    for layer in layers:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{layer.namespace}` LOCATION {{location}}",
            location=layer.location,
        )
        catalog_location = unquote(
            spark.catalog.getDatabase(f"`{layer.namespace}`").locationUri
        )
        if qualify_path(spark, catalog_location) != layer.location:
            raise ValueError(
                f"Namespace {layer.namespace} lies in {catalog_location}; choose other namespaces for {root}"
            )
    return Lakehouse(spark, root, *layers)


@cache
def _get_default_root(spark: SparkSession) -> str:
    """Return the default root, cached because namespaces stay put if the shared folder changes."""
    return f"{get_application_folder(spark)}/lakehouse"
