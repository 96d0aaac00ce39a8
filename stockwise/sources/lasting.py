"""Tables that last from run to run and change together, on plain Parquet.

A table consists of named parts, each a folder that is written once and never
changed. A version is a small text file that names the folders of every part of
every table. A run writes its new folders first and then publishes a version in one
step, so readers see all of its changes or none, and a run that stops early leaves
the version before it in place. Parts that a run doesn't name stay as they are, and
dropping a part rewrites nothing.

Of two runs that publish at the same time, the second fails: the number of its
version is taken. Nothing is ever deleted here; folders that no version names any
more can be removed by whoever keeps the store.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"


class LastingTables:
    """Tables in the folder ``root``, as of the latest version when this was made or committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        folder = self._path(os.path.join(root, VERSIONS))
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        self.version = max((int(n) for n in names if n.isdigit()), default=0)
        self.tables: dict[str, dict[str, str]] = {}
        if self.version:
            text = spark.read.text(self._version_path(self.version), wholetext=True).first()[0]
            self.tables = json.loads(text)

    def _version_path(self, version: int) -> str:
        return os.path.join(self.root, VERSIONS, f"{version:012d}")

    def parts(self, table: str) -> list[str]:
        """Names of the table's parts, in order."""
        return sorted(self.tables.get(table, {}))

    def read(self, table: str, schema: str, parts: list[str] | None = None) -> DataFrame:
        """Rows of the table, or of some of its parts; empty if it has none yet."""
        folders = self.tables.get(table, {})
        paths = [os.path.join(self.root, folders[p]) for p in (self.parts(table) if parts is None else parts)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def written(self, table: str, rows: DataFrame, part: str) -> dict[str, str]:
        """Write rows that make up several parts at once; returns the folder of each value of ``part``.

        They belong to no version until they are committed, to one table or to several.
        """
        folder = os.path.join(table, uuid.uuid4().hex)
        path = os.path.join(self.root, folder)
        # each part is written by one task, so the number of files doesn't grow with that of the tasks
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.withColumn("part", rows[part].cast("string")).repartition(tasks, "part").write.partitionBy("part").parquet(path)
        names = [f.getPath().getName() for f in self._files.listStatus(self._path(path))]
        return {n.removeprefix("part="): os.path.join(folder, n) for n in names if n.startswith("part=")}

    def commit(self, changes: dict[str, dict[str, DataFrame | str | None]]) -> int:
        """Write the given parts of each table, or take them from folders ``written`` before,
        drop those given as None, and publish the new version."""
        tables = {name: dict(parts) for name, parts in self.tables.items()}
        for name, parts in changes.items():
            kept = tables.setdefault(name, {})
            for part, rows in parts.items():
                kept.pop(part, None)
                if isinstance(rows, str):
                    kept[part] = rows
                elif rows is not None:
                    kept[part] = os.path.join(name, uuid.uuid4().hex)
                    rows.write.parquet(os.path.join(self.root, kept[part]))
        self._publish(json.dumps(tables, sort_keys=True))
        self.tables, self.version = tables, self.version + 1
        return self.version

    def _publish(self, text: str) -> None:
        """Write the version under another name and rename it, which fails if its number is taken."""
        draft = self._path(os.path.join(self.root, VERSIONS, f".{uuid.uuid4().hex}"))
        out = self._files.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        context = self.spark.sparkContext
        options = context._gateway.new_array(context._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = context._jvm.org.apache.hadoop.fs.Options.Rename.NONE
        target = self._path(self._version_path(self.version + 1))
        files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), context._jsc.hadoopConfiguration())
        files.rename(self._files.makeQualified(draft), self._files.makeQualified(target), options)
