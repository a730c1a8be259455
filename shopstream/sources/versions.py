"""Tables that change together, in versions.

Each write gets a folder of its own and never touches an older one. A version is a small
list of the folders that make up every table, and it counts from the moment its list is
complete. So readers switch to all new tables at once, those that have begun go on with the
files they started on, and a change that fails half-way is never seen. A partitioned table
can change in some partitions only; the others keep their folders.

One writer at a time. Old folders stay until storage rules expire them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.sources.sinks import CODEC, overwrite_layer
from shopstream.sources.tables import folder_names, path_exists

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: object) -> str:
    """The name that Spark gives a partition's folder."""
    return f"{column}={NULL_PARTITION if value is None else value}"


@dataclass(frozen=True)
class Version:
    """The tables as of one change: for each, its schema and the folder of each partition."""

    root: str
    number: int = 0
    run_id: int = 0
    tables: dict[str, dict] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = T.StructType.fromJson(self.tables[name]["schema"])
        folders = [os.path.join(self.root, name, folder) for folder in self.tables[name]["folders"].values()]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", os.path.join(self.root, name)).parquet(*folders).select(*schema.names)


@dataclass
class Draft:
    """A version in the making, which only its writer sees."""

    spark: SparkSession
    base: Version
    version: Version

    def read(self, name: str) -> DataFrame:
        return self.version.read(self.spark, name)

    def write(self, name: str, rows: DataFrame, partition_by: str | None = None, only: Iterable | None = None, dealt: bool = False) -> None:
        """Replaces a table, or of a partitioned one the partitions of the values in ``only``.

        Of these, the ones without a row go. Rows of other partitions mustn't be given. Rows that
        are ``dealt`` already lie in tasks as they shall lie in files.
        """
        write = f"write={uuid.uuid4().hex}"
        path = os.path.join(self.version.root, name, write)
        if dealt:
            rows.write.option("compression", CODEC).partitionBy(partition_by).parquet(path)
        else:
            overwrite_layer(rows, path, [partition_by] if partition_by else None)
        folders = {"": write}
        if partition_by:
            folders = {part: f"{write}/{part}" for part in folder_names(self.spark, path) if "=" in part}
        if only is not None and name in self.version:
            replaced = {partition_folder(partition_by, value) for value in only}
            folders |= {part: kept for part, kept in self.version.tables[name]["folders"].items() if part not in replaced}
        self.version.tables[name] = {"schema": json.loads(rows.schema.json()), "folders": folders}


    def write_together(self, *writes: tuple) -> None:
        """Several calls of ``write`` at once, so that small tables don't wait for each other's last tasks."""
        with ThreadPoolExecutor(len(writes)) as pool:
            list(pool.map(lambda write: self.write(*write), writes))


@dataclass(frozen=True)
class VersionedTables:
    root: str

    def _path(self, number: int) -> str:
        return os.path.join(self.root, "versions", f"version={number}")

    def _read(self, spark: SparkSession, number: int) -> Version:
        content = json.loads(spark.read.text(self._path(number)).first()[0])
        return Version(self.root, number, content["run_id"], content["tables"])

    def newest(self, spark: SparkSession, before_run: int | None = None) -> Version:
        """The newest complete version, or the newest made by a run before the given one; without any, one of no tables."""
        numbers = sorted((int(name.split("=")[1]) for name in folder_names(spark, os.path.join(self.root, "versions"))), reverse=True)
        for number in numbers:
            if path_exists(spark, os.path.join(self._path(number), "_SUCCESS")):
                version = self._read(spark, number)
                if before_run is None or version.run_id < before_run:
                    return version
        return Version(self.root)

    @contextmanager
    def change(self, spark: SparkSession, run_id: int = 0, base: Version | None = None) -> Iterator[Draft]:
        """A draft that starts as the newest version, or ``base``, and becomes the newest one if the block ends well."""
        newest = self.newest(spark)
        base = base or newest
        draft = Draft(spark, base, Version(self.root, newest.number + 1, run_id, dict(base.tables)))
        yield draft
        content = json.dumps({"run_id": run_id, "tables": draft.version.tables})
        spark.createDataFrame([(content,)], "value string").coalesce(1).write.mode("overwrite").text(self._path(draft.version.number))
