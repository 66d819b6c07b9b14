"""Stored tables: replace a table by name, append batches to a raw table, count tables.

A :class:`TableStore` keeps named Parquet tables under one root folder and, when given a
database name, also registers each one in the session catalog so that it can be read back with
``spark.table("db.name")``.  Writes are full replacements (the behaviour of a
DROP + CREATE TABLE AS), except :meth:`TableStore.append`, which adds a batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowpaw.operators.filters import filter_equals


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'"
            )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`" if self.database else f"parquet.`{self.path(name)}`"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` under ``name``, dropping what the name held before; return it read back."""
        if self.database:
            df.write.mode("overwrite").format("parquet").option("path", self.path(name)).saveAsTable(
                f"`{self.database}`.`{name}`"
            )
        else:
            df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Create the table if absent, then append ``df``; earlier rows are never changed."""
        if self.database:
            df.write.mode("append").format("parquet").option("path", self.path(name)).saveAsTable(
                f"`{self.database}`.`{name}`"
            )
        else:
            df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def register(self, name: str, path: str) -> None:
        """List Parquet files that lie elsewhere as a table of this store's database.

        A name that is taken points to the new files from then on; the old ones stay.
        """
        table = self.qualified(name)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")

    def read(self, name: str) -> DataFrame:
        if self.database:
            self.spark.catalog.refreshTable(f"`{self.database}`.`{name}`")
            return self.spark.table(f"`{self.database}`.`{name}`")
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether the store holds the table; any other trouble in reading it is raised."""
        if self.database:
            return self.spark.catalog.tableExists(self.qualified(name))
        try:
            self.read(name)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def sizes(self, names: Iterable[str]) -> DataFrame:
        """One row per table, ascending by name: name and total_rows.

        Counts run as one Spark job over the union of per-table counts; a table that cannot
        be read fails the job instead of reporting 0.
        """
        parts = [
            self.read(n).agg(F.count(F.lit(1)).cast("bigint").alias("total_rows")).select(
                F.lit(n).alias("name"), "total_rows"
            )
            for n in sorted(names)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.orderBy("name")

    def listing(self) -> DataFrame:
        """The session catalog's tables as (database, name); one row per table, metadata only."""
        rows = [
            (t.namespace[0] if t.namespace else None, t.name)
            for db in self.spark.catalog.listDatabases()
            for t in self.spark.catalog.listTables(db.name)
            if not t.isTemporary
        ]
        return self.spark.createDataFrame(rows, "database string, name string")

    def catalog_sizes(self) -> DataFrame:
        """Row count of every table the catalog lists under this store's database, by name.

        Unlike :meth:`sizes`, the table names come from the catalog, so tables added later are
        reported too.  A table that cannot be read fails the job.
        """
        if not self.database:
            raise ValueError("catalog_sizes needs a store registered under a database")
        names = [r.name for r in filter_equals(self.listing(), "database", self.database).collect()]
        if not names:
            return self.spark.createDataFrame([], "name string, total_rows bigint")
        return self.sizes(names)
