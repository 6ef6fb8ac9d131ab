"""A log that says which files hold the current rows of each table.

Jobs write new files next to the old ones and then commit: one more small file
in the log names all that changed, in as many tables as needed. Readers take
what the log names last, so they see all of a commit or nothing of it, and a
run that stops before its commit leaves every table as it was. One job at a
time may commit. Of the files that no table needs any more, a process removes
those it wrote itself; others are only named, for the deployment to remove.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Entry:
    """Files that a table's rows are in: of one load, or of one year after some loads."""

    table: str
    folder: str
    layout: str = ""
    load_date: dt.date | None = None
    year: int | None = None
    loads: tuple[dt.date, ...] = ()
    #: Columns that these files have besides those of the table.
    extra: tuple[str, ...] = ()


SCHEMA = T.StructType(
    [
        T.StructField("commit", T.IntegerType()),
        T.StructField("table", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("loads", T.ArrayType(T.DateType())),
        T.StructField("extra", T.ArrayType(T.StringType())),
    ]
)


#: Folders that this process has written; it removes no others.
_written_here: set[str] = set()


def new_folder(root: str) -> str:
    """A folder for one write, which no other write uses."""
    folder = f"{root}/version={uuid.uuid4().hex[:16]}"
    _written_here.add(folder)
    return folder


def remove_own(spark: SparkSession, paths: list[str]) -> list[str]:
    """Remove the partitions among `paths` that this process wrote; returns those of others that still exist."""
    left = []
    for name in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if name.rsplit("/", 1)[0] in _written_here:
            files.delete(path, True)
        elif files.exists(path):
            left.append(name)
    return left


class CommitLog:
    """The commits of one deployment, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _rows(self) -> list:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.path).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def entries(self, table: str) -> list[Entry]:
        """What has been committed for a table, in order (a row for each load or year and write)."""
        rows = sorted((r for r in self._rows() if r.table == table), key=lambda r: r.commit)
        return [Entry(r.table, r.folder, r.layout, r.load_date, r.year, tuple(r.loads), tuple(r.extra or ())) for r in rows]

    def commit(self, entries: list[Entry]) -> None:
        """Make all entries current at once."""
        if entries:
            number = max((r.commit for r in self._rows()), default=0) + 1
            rows = [(number, *astuple(e)) for e in entries]
            self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
