from pyspark.sql import functions as F

from postledger.functions.parsing import epoch_to_timestamp_sql


def test_finer_digits_than_microseconds_are_cut_off(spark):
    texts = ["1.9999999999", "1356998400.0000019"]
    found = spark.createDataFrame([(x,) for x in texts], "x string").select(F.expr(f"cast({epoch_to_timestamp_sql('x')} as string)").alias("t"))
    assert [r.t for r in found.collect()] == ["1970-01-01 00:00:01.999999", "2013-01-01 00:00:00.000001"]
