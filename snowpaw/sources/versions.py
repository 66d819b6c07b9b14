"""Stored tables that change together: readers see all of a change or nothing of it.

Every change writes new files and then publishes a list of all tables with their files, as the next
numbered version.  Publishing is one rename of a small file, so it happens or it does not; a job that
fails or is killed before leaves what readers find as it was.  Files of earlier versions are never
touched: whoever still reads them can finish.

A table is a list of folders, so adding rows writes only these rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snowpaw.sources.tables import TableStore

VERSIONS = "_versions"


class ConcurrentChange(RuntimeError):
    """Another job published a version since this change began."""


class Snapshot(TableStore):
    """The tables of one version; what is published later does not change it."""

    def __init__(self, spark: SparkSession, root: str, version: int, tables: dict, marks: dict):
        super().__init__(spark, root)
        self.version, self.tables, self.marks = version, tables, marks

    def exists(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"version {self.version} of {self.root} has no table {name}")
        schema = T.StructType.fromJson(self.tables[name]["schema"])
        folders = [f if f.startswith("/") or "://" in f else self.path(f) for f in self.tables[name]["folders"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        raise TypeError("a published version does not change; use VersionedStore.change()")

    append = replace


class Change(Snapshot):
    """Tables as they will be once the change is published."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.version + 1, dict(base.tables), dict(base.marks))
        self.base = base
        self.folder = f"data/{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{self.folder}/{name}-{uuid.uuid4().hex[:6]}"
        df.write.parquet(self.path(folder))
        return folder

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Let ``name`` hold the rows of ``df``, which may be read from the table itself."""
        self.tables[name] = {"schema": df.schema.jsonValue(), "folders": [self._write(name, df)]}
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``name``, which is made if it does not exist."""
        if name not in self.tables:
            return self.replace(name, df)
        table = self.tables[name]
        df = df.select(*[f["name"] for f in table["schema"]["fields"]])
        self.tables[name] = table | {"folders": [*table["folders"], self._write(name, df)]}
        return self.read(name)

    def adopt(self, name: str, path: str, schema: T.StructType) -> DataFrame:
        """Let ``name`` begin with Parquet files that lie elsewhere, without copying them."""
        self.tables[name] = {"schema": schema.jsonValue(), "folders": [path]}
        return self.read(name)


class VersionedStore(TableStore):
    """A folder of tables whose changes are published together."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._hadoop = spark._jvm.org.apache.hadoop.fs

    def _path(self, *parts: str):
        return self._hadoop.Path("/".join((self.root, *parts)))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def snapshot(self) -> Snapshot:
        """The latest published version; an empty one (version 0) if there is none."""
        files, folder = self._files(), self._path(VERSIONS)
        if not files.exists(folder):
            return Snapshot(self.spark, self.root, 0, {}, {})
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        latest = max((n for n in names if n.endswith(".json") and n[:-5].isdigit()), default=None)
        if latest is None:
            return Snapshot(self.spark, self.root, 0, {}, {})
        stream = files.open(self._path(VERSIONS, latest))
        try:
            content = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Snapshot(self.spark, self.root, int(latest[:-5]), content["tables"], content["marks"])

    def _publish(self, change: Change) -> None:
        name = f"{change.version:020d}.json"
        draft = self._path(VERSIONS, f".{name}-{uuid.uuid4().hex}")
        stream = self._files().create(draft)
        stream.write(json.dumps({"tables": change.tables, "marks": change.marks}).encode())
        stream.close()
        context = self._hadoop.FileContext.getFileContext(draft.toUri(), self.spark._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            context.rename(draft, self._path(VERSIONS, name), options)  # fails if the name is taken
        except Exception as error:
            self._files().delete(draft, False)
            if "FileAlreadyExistsException" in str(error):
                raise ConcurrentChange(f"version {change.version} of {self.root} was published meanwhile") from error
            raise

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Tables to be changed; published when the block ends, dropped if it fails.

        ``marks`` of the change are small named values that are published with it, such as the last
        batch that it took.
        """
        change = Change(self.snapshot())
        try:
            yield change
        except BaseException:
            self._files().delete(self._path(change.folder), True)  # made by this change alone
            raise
        self._publish(change)

    def exists(self, name: str) -> bool:
        return self.snapshot().exists(name)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def sizes(self, names) -> DataFrame:
        return self.snapshot().sizes(names)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        with self.change() as change:
            change.replace(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        with self.change() as change:
            change.append(name, df)
        return self.read(name)
