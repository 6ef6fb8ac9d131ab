"""Daily export files: CSV with a header, read by column name into the 21 raw text columns.

Reading keeps quoted fields intact across embedded newlines (`multiLine`),
treats a doubled quote as a quote inside a field, and keeps leading and
trailing spaces. Every field stays text; typing is the cleaning step's job.

Spark binds CSV columns by position, so the first line of each file is read on
its own, checked on the driver, and then used to bind that file's fields by
name. The data is read once, with Spark's own header handling.

Multi-line CSV cannot be split inside a file, so one task takes a file apart.
Its rows are then dealt evenly to all tasks, which do the dearer cleaning.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.functions.parsing import q
from postledger.schema import COUNTER_COLUMNS, RAW_COLUMNS

READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
#: Columns whose value no accepted row may lack.
NEEDED_COLUMNS = ("created_utc", *COUNTER_COLUMNS, "over_18")
#: First lines read at a time.
PARALLEL_HEADERS = 16


class DumpHeaderError(ValueError):
    """A dump file's header lacks columns, or has some that it must not have."""


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The column names of each CSV file under `path`, from its first line alone; empty files have none and are left out."""
    files = spark.read.text(path).inputFiles()
    first = lambda file: spark.read.text(unquote(file)).first()
    with ThreadPoolExecutor(PARALLEL_HEADERS) as pool:
        return {file: next(csv.reader([line[0]]), []) for file, line in zip(files, pool.map(first, files)) if line}


def read_columns(spark: SparkSession, path: str, headers: dict[str, list[str]], names: Sequence[str]) -> DataFrame:
    """The named text columns of CSV files, whatever their order in each file; one that a file lacks is NULL in its rows.

    Returns them after any partition columns of the folder layout (such as
    dump_date), with empty fields as NULL, and the source file.
    """
    slots = [f"_c{i}" for i in range(max(map(len, headers.values()), default=1))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in slots])
    # Spark leaves out each file's header itself, however files are dealt to tasks.
    read = spark.read.options(**{**READ_OPTIONS, "header": "true", "enforceSchema": "true"}).schema(schema)
    rows = read.csv(path).select("*", F.input_file_name().alias("source_file"))
    folders = [c for c in rows.columns if c not in slots and c != "source_file"]
    places = [(file, [own.index(c) if c in own else None for c in names]) for file, own in headers.items()]
    data = rows.join(F.broadcast(spark.createDataFrame(places, "source_file string, __at array<int>")), "source_file")
    bound = []
    for n, name in enumerate(names):
        cases = " ".join(f"WHEN {i} THEN {slot}" for i, slot in enumerate(slots))
        bound.append(f"nullif(CASE __at[{n}] {cases} END, '') AS {q(name)}")
    return data.selectExpr(*[q(c) for c in folders], *bound, "source_file").hint("rebalance")


def read_dump_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read dump CSV files under `path` by header name.

    Returns the 21 raw text columns (empty fields as NULL), the source file,
    and any partition columns of the folder layout (such as dump_date). Files
    with other columns fail the read.
    """
    headers = file_headers(spark, path)
    bad = [(file, names) for file, names in headers.items() if sorted(names) != sorted(RAW_COLUMNS)]
    if bad:
        raise DumpHeaderError(f"dump files whose columns differ from the export's: {bad}")
    return read_columns(spark, path, headers, RAW_COLUMNS)


def new_columns(headers: dict[str, list[str]]) -> list[str]:
    """Columns that some file has besides the export's, in order of name.

    Fails if a file lacks a column that every row needs, or has one without a
    name, twice, or named like one of the stored tables, in any case of letters.
    """
    own = {*RAW_COLUMNS, "load_date", "created_month", "dump_date", "reasons", "line", "source_file", "version"}
    found = {c for names in headers.values() for c in names} - set(RAW_COLUMNS)
    for file, names in headers.items():
        missing = [c for c in NEEDED_COLUMNS if c not in names]
        if missing:
            raise DumpHeaderError(f"{file} lacks columns that every row needs: {missing}")
        if "" in names or len(set(names)) < len(names):
            raise DumpHeaderError(f"{file} has columns without a name or with the same name: {names}")
    taken = sorted(c for c in found if c.lower() in own or c.startswith("__") or sum(c.lower() == x.lower() for x in found) > 1)
    if taken:
        raise DumpHeaderError(f"new columns whose names are taken: {taken}")
    return sorted(found)


def write_dump_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write raw rows as CSV with a header in the given column order, quoting every field."""
    cols = columns or list(RAW_COLUMNS)
    (
        df.select(*cols)
        .write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
