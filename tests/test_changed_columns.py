"""Daily CSV files may gain and lose columns; stored loads stay as they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import raw_frame, raw_row
from postledger.plans.jobs import Warehouse, ingest_all, ingest_changing_files
from postledger.schema import RAW_COLUMNS, STORED_HISTORY_SCHEMA
from postledger.sources.csv_dumps import DumpHeaderError, write_dump_csv

DAYS = [dt.date(2021, 1, d) for d in (1, 2, 3)]


def export(spark, root, day, columns, **values):
    """A made-up file of one good and one refused row."""
    rows = raw_frame(spark, [raw_row(day, id="good", is_self="True", title="two\nlines", **values), raw_row(day, id="bad", score="many")])
    rows = rows.withColumns({"region": F.when(F.col("id") == "good", F.lit(" NA")), "ID 2": F.lit("7")})
    write_dump_csv(rows.coalesce(1), f"{root}/dump_date={day}", [f"`{c}`" for c in columns])


def test_new_columns_are_kept_and_dropped_ones_are_missing(spark, workdir):
    wh = Warehouse(spark, f"{workdir}/tables")
    ingest_all(wh, raw_frame(spark, [raw_row(DAYS[0], id="old")]))
    assert wh.history.read().columns == STORED_HISTORY_SCHEMA.fieldNames()

    exports = f"{workdir}/exports"
    export(spark, exports, DAYS[1], [c for c in RAW_COLUMNS if c != "is_self"])
    export(spark, exports, DAYS[2], [*RAW_COLUMNS[::-1], "region", "ID 2"])
    changes = ingest_changing_files(wh, exports).orderBy("dump_date").collect()
    assert [(r.dump_date, r.new_columns, r.dropped_columns) for r in changes] == [(DAYS[1], [], ["is_self"]), (DAYS[2], ["ID 2", "region"], [])]

    def held():
        found = wh.history.read().orderBy("load_date")
        assert found.columns == [*STORED_HISTORY_SCHEMA.fieldNames(), "ID 2", "region"]
        return [(r.load_date, r.id, r.title, r.is_self, r["ID 2"], r.region) for r in found.collect()]

    expected = [(DAYS[0], "old", "", None, None, None), (DAYS[1], "good", "two\nlines", None, None, None), (DAYS[2], "good", "two\nlines", True, "7", " NA")]
    assert held() == expected
    assert [(r.dump_date, r.reasons, r["ID 2"]) for r in wh.read_quarantine().orderBy("dump_date").collect()] == [
        (DAYS[1], ["score:unparsable"], None), (DAYS[2], ["score:unparsable"], "7"),
    ]
    wh.history.drop_repeats()
    assert held() == expected


@pytest.mark.parametrize("columns, cause", [
    ([c for c in RAW_COLUMNS if c != "ups"], "ups"), ([*RAW_COLUMNS, "region", "region"], "region"),
])
def test_unusable_files_are_refused_and_change_nothing(spark, workdir, columns, cause):
    exports, wh = f"{workdir}/exports", Warehouse(spark, f"{workdir}/tables")
    export(spark, exports, DAYS[0], RAW_COLUMNS)
    export(spark, exports, DAYS[1], RAW_COLUMNS)
    rows = spark.createDataFrame([(",".join(columns),), (",".join("x" for _ in columns),)], "value string")
    rows.coalesce(1).write.mode("append").text(f"{exports}/dump_date={DAYS[1]}")
    with pytest.raises(DumpHeaderError, match=cause):
        ingest_changing_files(wh, exports)
    assert wh.history.loads() == [] and wh.columns.loads() == []
