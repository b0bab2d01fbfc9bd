"""A result table with versions: many small inserts, merged while readers go on.

Rows lie in Parquet parts below ``records``.  A manifest names the parts that
make up the table and the versions it has had; each change writes its parts
first and then publishes the next manifest, whole or not at all.  Readers take
the newest manifest, so they see the table before or after a change.  A change
that is interrupted leaves a part that no manifest names, and loses nothing.

Each row carries the number of the version that added it.  Merging therefore
keeps earlier versions readable without keeping their files.

Parts are divided by source and merged parts are sorted by id, so a lookup
reads one source's folder and, by the ranges in the files, few of its rows.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwash.operators.records import RECORD_COLUMNS, lookup_records, new_records
from postwash.schemas import SENTIMENT_RECORD
from postwash.sources.tables import complete_folders, path_exists

_ADDED, _PART, _FOLDER = "added_in", "part", "source_folder"
_STORED = T.StructType([*SENTIMENT_RECORD.fields, T.StructField(_ADDED, T.IntegerType()),
                        T.StructField(_PART, T.StringType()), T.StructField(_FOLDER, T.StringType())])


def _folder(source: Column) -> Column:
    """The folder of a source; a missing or empty name has no folder of its own."""
    return F.coalesce(F.nullif(source, F.lit("")), F.lit("unnamed"))


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole; ``FileExistsError`` if the path is taken."""
    context, hadoop = spark.sparkContext, spark.sparkContext._jvm.org.apache.hadoop.fs
    target, conf = hadoop.Path(path), context._jsc.hadoopConfiguration()
    draft = hadoop.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    storage = target.getFileSystem(conf)
    out = storage.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    draft, target = storage.makeQualified(draft), storage.makeQualified(target)
    never_overwrite = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, never_overwrite)
    except Py4JJavaError as failure:
        storage.delete(draft, False)
        if "FileAlreadyExists" in failure.java_exception.getClass().getName():
            raise FileExistsError(path) from None
        raise


class VersionedRecords:
    """The table below ``root``, which is created by its first insert.

    One job inserts at a time; merges and erasures may run beside it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()
        self._number, self._manifest = 0, {"parts": [], "versions": []}

    # -- the manifest ------------------------------------------------------------------

    def _path(self, number: int) -> str:
        return f"{self.root}/manifests/{number:012}.json"

    def _current(self) -> dict[str, list[str]]:
        """The newest manifest: numbers have no gaps, so look on from the last one known."""
        known = self._number
        while path_exists(self.spark, self._path(self._number + 1)):
            self._number += 1
        if self._number > known:
            row = self.spark.read.schema("parts array<string>, versions array<string>").json(self._path(self._number))
            self._manifest = row.first().asDict()
        return self._manifest

    def _commit(self, add: list[str], remove: list[str] = (), version: str | None = None) -> None:
        """Publish the next manifest; one that another job published meanwhile is built upon."""
        expected = len(self._manifest["versions"])
        while True:
            now = self._current()
            if not set(remove) <= set(now["parts"]):
                raise RuntimeError("another job has replaced the same parts; run this one again")
            if version is not None and len(now["versions"]) != expected:
                raise RuntimeError("another job has inserted records; run this insert again")
            manifest = {"parts": [p for p in now["parts"] if p not in remove] + list(add),
                        "versions": now["versions"] + ([version] if version is not None else [])}
            try:
                publish(self.spark, self._path(self._number + 1), json.dumps(manifest))
            except FileExistsError:
                continue
            self._number, self._manifest = self._number + 1, manifest
            return

    # -- rows ----------------------------------------------------------------------------

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        (rows.select(*RECORD_COLUMNS, _ADDED, _folder(F.col("source")).alias(_FOLDER))
         .write.partitionBy(_FOLDER).parquet(f"{self.root}/records/{_PART}={part}"))
        self._written.add(part)
        return part

    def _rows(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _STORED)
        folder = f"{self.root}/records"
        return (self.spark.read.schema(_STORED).option("basePath", folder)
                .parquet(*[f"{folder}/{_PART}={part}" for part in parts]))

    def read(self, version: str | None = None) -> DataFrame:
        """The records of the newest version, or of the named one."""
        now = self._current()
        rows = self._rows(now["parts"])
        if version is not None:
            rows = rows.where(F.col(_ADDED) <= now["versions"].index(version))
        return rows.select(*RECORD_COLUMNS)

    def lookup(self, source: str | None = None, id: int | None = None) -> DataFrame:
        """Records by source, by id or by both; other sources' folders aren't read."""
        rows = self._rows(self._current()["parts"])
        if source is not None:
            rows = rows.where(F.col(_FOLDER) == F.lit(source or "unnamed"))
        return lookup_records(rows, source, id).select(*RECORD_COLUMNS)

    def versions(self) -> DataFrame:
        """(version, added, records, scored) of every version, oldest first, from one pass over the rows."""
        now = self._current()
        names = self.spark.createDataFrame(list(enumerate(now["versions"])), f"{_ADDED} int, version string")
        counts = self._rows(now["parts"]).groupBy(_ADDED).agg(
            F.count(F.lit(1)).alias("added"), F.count("sentiment_score").alias("scored"))
        upto = Window.orderBy(_ADDED).rowsBetween(Window.unboundedPreceding, 0)  # one row for each version
        total = lambda column: F.coalesce(F.sum(column).over(upto), F.lit(0)).alias
        return names.join(counts, _ADDED, "left").select(
            "version", F.coalesce("added", F.lit(0)).alias("added"), total("added")("records"), total("scored")("scored"))

    # -- changes ---------------------------------------------------------------------------

    def append(self, records: DataFrame, version: str) -> None:
        """Add records whose ids are new, as a version with a name of its own."""
        versions = self._current()["versions"]
        if version in versions:
            raise ValueError(f"the table has a version {version!r} already")
        part = self._write(records.withColumn(_ADDED, F.lit(len(versions))))
        self._commit([part], version=version)

    def insert(self, candidates: DataFrame, version: str) -> None:
        """Add the candidates whose id the table doesn't hold, once each."""
        self.append(new_records(candidates, self.read()), version)

    def merge(self) -> None:
        """Rewrite all parts as one, with files of even size in the order of source and id.

        The replaced files stay for readers that have begun; see ``drop_replaced``.
        """
        parts = list(self._current()["parts"])
        ordered = (self._rows(parts).withColumn(_FOLDER, _folder(F.col("source")))
                   .repartitionByRange(_FOLDER, "id").sortWithinPartitions(_FOLDER, "id"))
        self._commit([self._write(ordered)], parts)

    def erase(self, ids: DataFrame) -> DataFrame:
        """Remove the records with these ids from every version; returns the list of ids erased, as stored.

        Only parts that hold such a record are rewritten.  The list is written
        first, so an interrupted run leaves a list and an unchanged table.
        """
        parts = list(self._current()["parts"])
        path = f"{self.root}/erased/{uuid.uuid4().hex}"
        self._rows(parts).join(ids.select("id"), "id", "left_semi").select("id", _PART).write.parquet(path)
        erased = self.spark.read.schema(f"id long, {_PART} string").parquet(path)
        touched = [row[0] for row in erased.select(_PART).distinct().collect()]  # parts, which the manifest lists anyway
        if touched:
            kept = self._rows(touched).join(erased.select("id"), "id", "left_anti")
            self._commit([self._write(kept)], touched)
        self.drop_replaced()
        return erased.select("id")

    def drop_replaced(self) -> list[str]:
        """Delete replaced parts that this object wrote; returns those of other runs, for their owner to delete.

        Call it when no reader of an older manifest is left.  A part that is
        still being written isn't listed.
        """
        now = set(self._current()["parts"])
        context = self.spark.sparkContext
        for part in self._written - now:
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/records/{_PART}={part}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        self._written &= now
        return [path for path in complete_folders(self.spark, f"{self.root}/records")
                if path.rpartition("=")[2] not in now]
