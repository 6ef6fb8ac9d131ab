"""Erase posts on request, from every stored table and for good."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postledger.operators import erasure as E
from postledger.plans.jobs import ERASED_SCHEMA, Warehouse
from postledger.session import new_workspace
from postledger.sources.history_store import TAKEN_OVER


def erase_posts(wh: Warehouse, requests: DataFrame, day: dt.date) -> DataFrame:
    """Erase the posts whose `id` is in `requests`; returns the rows erased so far by id, source and date of request.

    The requests are remembered first, so every later load leaves these posts
    out. History, quarantine and all year-table snapshots then change in one
    commit, and the replaced files are removed (`Warehouse.remove_unused`
    names those that another process wrote). A run that stops can be repeated:
    it erases whatever is left. Posts that only link to a requested one stay.
    """
    known = wh.requests.load(day).select("id").unionByName(E.requested_ids(requests)).distinct()
    wh.log.commit(wh.requests.write(known.withColumn("requested", F.lit(day)), [day]))
    ids = wh.requests.load(day).select("id")
    others = lambda rows: E.other_posts(rows, ids)

    entries, counts = [], []
    for table in (wh.history, wh.rejected):
        path = new_workspace(wh.spark, "erased-rows")
        E.rows_per_post(table.read(), ids, table.date).write.parquet(path)
        found = wh.spark.read.parquet(path)
        counts.append(found.groupBy("id").agg(F.sum("n_rows").alias("n_rows")).withColumn("source", F.lit(table.name)))
        # Single rows can't be erased from a table that was taken over, so none of its loads stays there.
        days = {r[0] for r in found.select(table.date).distinct().collect()}
        if days and table is wh.history:
            needed = table.files_needed()
            days |= {d for d, e in table.current().items() if e.layout == TAKEN_OVER}
            entries += table.rewritten({d: needed[d] for d in days}, others)
        elif days:
            entries += table.write(others(table.read(days)).hint("rebalance", table.date), days)

    held = wh.years.needed()
    snapshots = [wh.years.read_all([e.year], {e.year: (e.folder, set())}) for e in held]
    if snapshots and not E.rows_per_post(reduce(DataFrame.unionByName, snapshots), ids).isEmpty():
        now = wh.years.read_all(sorted({e.year for e in held}))
        counts.append(E.rows_per_post(now, ids).withColumn("source", F.lit("years")))
        entries += wh.years.rewritten(others)

    if entries:
        new = reduce(DataFrame.unionByName, counts).withColumn("requested", F.lit(day)).select(*ERASED_SCHEMA.fieldNames())
        every = wh.erased.load(day).unionByName(new).groupBy("id", "source", "requested").agg(F.sum("n_rows").alias("n_rows"))
        wh.log.commit([*entries, *wh.erased.write(every, [day])])
    wh.remove_unused()
    return wh.erased.read()
