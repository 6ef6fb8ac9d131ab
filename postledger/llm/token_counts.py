"""Token counts of texts, with a cache of counts by content and tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.llm.vocabularies import Vocabulary
from postledger.llm.words import slices

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def content_digest(text: str) -> Column:
    """SHA-256 of a text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256))


def cached_counts(spark: SparkSession, cache: str, vocabulary: Vocabulary) -> DataFrame:
    """What the cache in folder `cache` holds for a tokenizer, each text once."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    own = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == vocabulary.version)
    return own.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache: str, text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with `n_bytes` (UTF-8) and `n_tokens` of the whole text.

    Texts are looked up in the cache by their digest and the tokenizer's. Each
    text that it lacks is encoded once, however many rows hold it, and its
    count is appended, so that a later run, or one that follows a failure,
    encodes only what is new. Two runs may append the same text; readers take
    it once. Null counts as an empty text, which has no tokens. Columns named
    `n_bytes` or `n_tokens` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_bytes", "n_tokens")
    texts = docs.select(content_digest(text).alias("content"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    missing = texts.groupBy("content").agg(F.any_value("text").alias("text")).join(cached_counts(spark, cache, vocabulary), "content", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = vocabulary.counter()
        for part in slices(batches, "text"):
            yield pa.record_batch([part.column("content"), pa.array(count(part.column("text").to_pylist()), pa.int64())], ["content", "n_tokens"])

    new = missing.select("content", "text").mapInArrow(encode, "content binary, n_tokens long")
    new.select("content", F.lit(vocabulary.version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    counts = cached_counts(spark, cache, vocabulary).withColumnRenamed("content", "__content")
    n_bytes = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long")
    return (
        docs.withColumns({"__content": content_digest(text), "n_bytes": n_bytes})
        .join(counts, "__content", "left").drop("__content")
    )
