"""One CSV file gives the same rows however it is divided for reading."""

import csv
import datetime as dt
import random

import pytest

from postledger.plans.jobs import Warehouse, ingest_file
from postledger.schema import RAW_COLUMNS
from postledger.sources.csv_dumps import DumpHeaderError
from postledger.sources.large_csv import read_large_csv

DAY = dt.date(2021, 2, 1)


def made_up_file(path):
    """Made-up records with quotes, commas, backslashes and line breaks, one of them over many blocks; returns (line, fields)."""
    rng = random.Random(2)
    values = ["x", "", 'say "hi"', "a,b", "two\nlines", "\n\n", 'quote"\n"', "end\\", " spaced ", "é😀", "cr\r\nlf", '""']
    columns, rows, line = rng.sample(RAW_COLUMNS, len(RAW_COLUMNS)), [], 2
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(columns)
        for i in range(400):
            row = {c: rng.choice(values) for c in columns} | {"id": str(i)}
            if i == 200:
                row["selftext"] = 'long "text"\n' * 3000
            out.writerow([row[c] for c in columns])
            rows.append((line, *[row[c] or None for c in RAW_COLUMNS]))
            line += 1 + sum(x.count("\n") for x in row.values())
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 27, 4001, 397])
def test_rows_do_not_depend_on_blocks(spark, workdir, block_bytes):
    rows = made_up_file(f"{workdir}/all.csv")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, str(block_bytes))
        found = read_large_csv(spark, f"{workdir}/all.csv")
        assert sorted(map(tuple, found.collect())) == rows
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_refused_rows_name_their_line(spark, workdir):
    good = {"created_utc": "1370000000.0", "score": "1", "ups": "1", "downs": "1", "num_comments": "0", "over_18": "False", "title": "two\nlines"}
    with open(f"{workdir}/day.csv", "w", newline="") as f:
        out = csv.DictWriter(f, RAW_COLUMNS, lineterminator="\n")
        out.writeheader()
        out.writerows([good | {"id": "a"}, good | {"id": "b", "score": "12x"}, good | {"id": "c"}])
    wh = Warehouse(spark, f"{workdir}/wh")
    for _ in range(2):
        found = ingest_file(wh, f"{workdir}/day.csv", DAY).select("line", "id", "reasons").collect()
        assert sorted(map(tuple, found)) == [(2, "a", []), (4, "b", ["score:unparsable"]), (6, "c", [])]
    assert sorted(r.id for r in wh.history.load(DAY).collect()) == ["a", "c"]
    assert [(r.line, r.id, r.reasons) for r in wh.read_quarantine().collect()] == [(4, "b", ["score:unparsable"])]


def test_unknown_columns_are_refused(spark, workdir):
    with open(f"{workdir}/x.csv", "w") as f:
        f.write("id,score\na,1\n")
    with pytest.raises(DumpHeaderError, match="id"):
        read_large_csv(spark, f"{workdir}/x.csv")
