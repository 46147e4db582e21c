"""Idempotent keyed tables on plain Parquet.

Plain Parquet tables cannot be merged in place, so a keyed table is a
folder of versions: an upsert writes version ``n`` from the latest rows below
``n`` and its updates.  Writing version ``n`` again (a replayed micro-batch or
a rerun) produces the same rows, so upserts are idempotent.  A version counts
once its ``_SUCCESS`` mark is there, and nothing is overwritten while it is
read, since every write goes to a new folder.

A partitioned table (``v=<n>/part=<value>``) holds in version ``n`` only the
partitions that its updates touched, and readers take each partition's latest
version.  An upsert therefore rewrites only the days or buckets it changes.
Which those are is read off folder names, never off stored rows.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import fresh_dir

_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


class KeyedTable:
    """Rows by ``keys``; an update replaces the row with its keys.

    ``partition_col``, one of the keys, or ``buckets`` of the first key's hash
    divide the table.  With ``merge``, stored rows and updates of the same keys
    go through it together and it decides what stays; it must leave one row per
    key and not depend on the order in which updates came.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: list[str], partition_col: str | None = None,
        buckets: int | None = None, merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        if partition_col is not None and partition_col not in keys:
            raise ValueError(f"{partition_col} must be a key: a row that changed its partition would stay in both")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_col = partition_col
        self.buckets = buckets
        self.merge = merge

    def _part(self) -> Column | None:
        if self.partition_col is not None:
            return F.col(self.partition_col).cast("string")
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("string") if self.buckets else None

    def _folders(self, pattern: str) -> list[str]:
        """Paths under the table's folder that fit a glob pattern."""
        files, found = self._files(f"{self.path}/{pattern}")
        return [status.getPath().toString() for status in files.globStatus(found) or []]

    def _files(self, path: str) -> tuple:
        """The file system that ``path`` lies in, and the path as that system takes it."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), found

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return sorted(int(mark.split("/")[-2][2:]) for mark in self._folders("v=*/_SUCCESS"))

    def _latest(self, below: int | None = None) -> dict[str | None, str]:
        """The folder with the latest rows of each partition; one for all without partitions."""
        known = {v for v in self.versions() if below is None or v < below}
        if self._part() is None:
            return {None: f"{self.path}/v={max(known)}"} if known else {}
        best: dict[str | None, tuple[int, str]] = {}
        for folder in self._folders("v=*/part=*"):
            version, part = int(folder.split("/")[-2][2:]), unquote(folder.split("/")[-1][5:])
            if version in known:
                part = None if part == _NULL_PART else part
                best[part] = max(best.get(part, (-1, "")), (version, folder))
        return {part: folder for part, (_, folder) in best.items()}

    def read(self, below: int | None = None, parts: Callable[[str | None], bool] | None = None) -> DataFrame | None:
        """Rows of the latest committed version (below ``below`` if given), of all partitions or those that ``parts`` accepts."""
        return self._rows({part: folder for part, folder in self._latest(below).items() if parts is None or parts(part)})

    def _rows(self, folders: dict[str | None, str]) -> DataFrame | None:
        try:
            return self.spark.read.parquet(*folders.values()) if folders else None
        except AnalysisException as error:  # all rows of these partitions were deleted
            return _nothing_written(error)

    def upsert(self, updates: DataFrame, version: int | None = None) -> None:
        """Publishes the table with ``updates`` as ``version``, by default the next one."""
        version, before = self._next(version)
        if self.merge is not None:
            updates = self.merge(updates)
        if before:
            updates, before = self._staged(updates, version, before)
            base = self._rows(before)
            if base is not None:
                updates = self._without(base, updates).unionByName(updates) if self.merge is None else self.merge(base.unionByName(updates))
        self._write(updates, f"{self.path}/v={version}")

    def delete(self, keys: DataFrame, version: int | None = None) -> None:
        """Publishes the table without the rows whose keys are in ``keys``."""
        version, before = self._next(version)
        keys, before = self._staged(keys.select(*self.keys), version, before)
        base = self._rows(before)
        if base is None:
            return
        self._write(self._without(base, keys), f"{self.path}/v={version}")
        # A partition that lost all its rows needs a folder too, or its old rows would count again.
        for part, folder in before.items():
            if part is not None or self._part() is not None:
                self._files(folder)[0].mkdirs(self._files(f"{self.path}/v={version}/{folder.split('/')[-1]}")[1])

    def _next(self, version: int | None) -> tuple[int, dict[str | None, str]]:
        version = max(self.versions(), default=-1) + 1 if version is None else version
        return version, self._latest(version)

    def _staged(self, rows: DataFrame, version: int, before: dict[str | None, str]) -> tuple[DataFrame, dict[str | None, str]]:
        """``rows`` stored, so that they are computed once, and those of the folders whose partitions they touch."""
        self._write(rows, f"{self.path}/_updates/v={version}")
        if self._part() is not None:
            touched = {unquote(f.split("/")[-1][5:]) for f in self._folders(f"_updates/v={version}/part=*")}
            before = {p: f for p, f in before.items() if (_NULL_PART if p is None else p) in touched}
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/_updates/v={version}").select(*rows.columns), before

    def _write(self, rows: DataFrame, path: str) -> None:
        part = self._part()
        if part is None:
            rows.write.mode("overwrite").parquet(path)
        else:
            rows = rows.withColumn("part", part).hint("rebalance", "part")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(path)

    def _without(self, base: DataFrame, rows: DataFrame) -> DataFrame:
        """``base`` without the rows that share their keys with ``rows``."""
        new = rows.select(*[F.col(k).alias(f"new_{n}") for n, k in enumerate(self.keys)]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"new_{n}")) for n, k in enumerate(self.keys)]
        return base.join(new, same, "left_anti")


def kept(rows: DataFrame, name: str, keys: list[str], table: str | None = None, **options) -> DataFrame:
    """Upserts ``rows`` into the keyed table at ``table`` and returns what it then holds.

    Without a path the table is a new one, called ``name``, in the shared work folder."""
    target = KeyedTable(rows.sparkSession, table or fresh_dir(rows.sparkSession, name), keys, **options)
    target.upsert(rows)
    stored = target.read()
    return rows.limit(0) if stored is None else stored


def newest(keys: list[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the row with the greatest ``order`` for each of ``keys``."""

    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), order).alias("last"))
        return last.select("last.*")

    return merge


def _nothing_written(error: AnalysisException) -> None:
    """Passes over a folder that is missing or empty; any other failure to read is raised."""
    if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
        raise error


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Append-style output keyed by batch: rewriting a batch replaces it."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    except AnalysisException as error:
        return _nothing_written(error)
