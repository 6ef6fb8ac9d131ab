"""One large CSV file, read by many tasks although its quoted fields hold line breaks.

Spark's text reader deals the lines of a file out by blocks. Whether a line
begins a record depends only on the number of quotes before it: in a quoted
field it is odd. A first pass notes for each block its lines, its quotes, and
where its last record begins, for both cases. From these few numbers follow the
line number and the case at the start of every block. The second pass joins
lines to records block by block; a record that goes on in the next block comes
in parts, which are put together at the end. Spark parses the records' fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postledger.schema import RAW_COLUMNS
from postledger.session import new_workspace
from postledger.sources.csv_dumps import READ_OPTIONS, DumpHeaderError, read_dump_csv

QUOTE = READ_OPTIONS["quote"]
#: From this size on, a file is worth the further passes that reading it in parallel takes.
LARGE_FILE = 128 << 20


def quotes_before(lines: pa.Array) -> np.ndarray:
    """The number of quotes before each line, and at last that of all."""
    return np.r_[0, np.cumsum(pc.count_substring(lines, QUOTE).to_numpy())]


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The lines of each batch, divided where a new block of the file begins."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(blocks)) + 1, len(blocks)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield int(blocks[a]), batch.column("value").slice(a, b - a)


def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a block: its lines and quotes, and its last line that begins a record if it starts outside or inside quotes."""
    for block, lines in by_block(batches):
        before = quotes_before(lines)
        last = [np.flatnonzero(before[:-1] % 2 == odd) for odd in (0, 1)]
        yield pa.RecordBatch.from_pylist([{"block": block, "lines": len(lines), "quotes": int(before[-1]), **{f"last{i}": int(x[-1]) if len(x) else -1 for i, x in enumerate(last)}}])


def block_starts(parts: list) -> dict[int, tuple[int, int]]:
    """For each block, its first line's number and, if that line goes on with a record, the number of the record's first line, else 0."""
    starts: dict[int, tuple[int, int]] = {}
    line, odd, record = 1, 0, 0
    for part in parts:
        starts.setdefault(part.block, (line, record if odd else 0))
        last = part.last1 if odd else part.last0
        record = line + last if last >= 0 else record
        line, odd = line + part.lines, (odd + part.quotes) % 2
    return starts


def join_lines(batches: Iterator[pa.RecordBatch], starts: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Records with the number of their first line; those that reach over a block's end come in parts, numbered by block."""
    block, line, first, rest = -1, 0, 0, []

    def part() -> pa.RecordBatch:
        return pa.record_batch({"line": [first], "part": [block], "record": pa.array(["\n".join(rest)], pa.string())})

    for own, lines in by_block(batches):
        if own != block:
            if rest:
                yield part()
            block, (line, first), rest = own, starts[own], []
        inside = first > 0
        odd = (quotes_before(lines) + inside) % 2
        begins = np.flatnonzero(odd[:-1] == 0)
        if inside:
            upto = int(begins[0]) if len(begins) else len(lines)
            rest += lines.slice(0, upto).to_pylist()
            if len(begins) or not odd[-1]:
                # A part if the record began in an earlier block, else the whole record.
                yield part() if first < starts[block][0] else part().set_column(1, "part", pa.array([None], pa.int64()))
                first, rest = 0, []
        if len(begins):
            ends = np.r_[begins[1:], len(lines)]
            if odd[-1]:
                first, rest = line + int(begins[-1]), lines.slice(begins[-1]).to_pylist()
                begins, ends = begins[:-1], ends[:-1]
            if len(begins):
                lists = pa.ListArray.from_arrays(pa.array(np.r_[begins, ends[-1]], pa.int32()), lines)
                yield pa.record_batch({"line": begins + line, "part": pa.nulls(len(begins), pa.int64()), "record": pc.binary_join(lists, "\n")})
        line += len(lines)
    if rest:
        yield part()


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one dump CSV file by header name, in parallel: `line`, where a record starts (the header is line 1), and the 21 raw text columns.

    Only a line feed ends a line. Empty fields read as null and empty lines are
    left out. The joined records are written down once before they are parsed.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_block_start").alias("block"))
    # Parts of a block come in the order in which its task read them.
    found = lines.mapInArrow(survey, "block long, lines long, quotes long, last0 long, last1 long").withColumn("nth", F.monotonically_increasing_id())
    starts = block_starts(sorted(found.collect(), key=lambda r: (r.block, r.nth)))
    work = new_workspace(spark, "csv-records")
    lines.mapInArrow(lambda batches: join_lines(batches, starts), "line long, part long, record string").write.parquet(work)
    records = spark.read.parquet(work)
    parts = F.array_sort(F.collect_list(F.struct("part", "record")))
    split = records.where("part is not null").groupBy("line").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
    whole = records.where("part is null").select("line", "record").unionByName(split)
    header = spark.read.options(**{**READ_OPTIONS, "multiLine": "false"}).csv(path).first()
    names = [x for x in header or [] if x is not None]
    if sorted(names) != sorted(RAW_COLUMNS):
        raise DumpHeaderError(f"{path}: columns differ from the export's: {names}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names]).toDDL()
    fields = F.from_csv("record", schema, {k: v for k, v in READ_OPTIONS.items() if k != "header"})
    # As a generator, parsing runs once a record, however often later steps use its fields.
    data = whole.where("line > 1 and record != ''").select("line", F.inline(F.array(fields)))
    return data.select("line", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])


def read_day_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 21 raw text columns of a day's CSV files, by header name: a single large file is read by many tasks, others by one each."""
    if len(spark.read.text(path).inputFiles()) == 1:
        start = spark.read.text(path, lineSep="\n").select("value", "_metadata.file_size").first()
        # Lines that end in a carriage return too are left to Spark's own reader.
        if start and start.file_size > LARGE_FILE and not start.value.endswith("\r"):
            return read_large_csv(spark, path).select(*RAW_COLUMNS)
    return read_dump_csv(spark, path).select(*RAW_COLUMNS)
