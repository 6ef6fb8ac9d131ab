"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of the tables) and returns the
documents it keeps, with the columns of `documents` and texts as it leaves them.
The last returns token ids and their places in sequences instead. Stages are
written as Parquet one by one, so a failed run loses only the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.llm.language import UNKNOWN, fit_language_model, identify_language
from postledger.llm.mixing import mixed_documents
from postledger.llm.near_duplicates import near_duplicates
from postledger.llm.packing import pack_documents
from postledger.llm.queries import tokenizer_file
from postledger.llm.repeated_passages import remove_repeated_passages
from postledger.llm.staging import stage
from postledger.llm.vocabularies import Vocabulary
from postledger.sources.tables import read_table

#: Languages whose documents stay; None for all.
WANTED_LANGUAGES: tuple[str, ...] | None = ("de", "en", "es", "fr")
#: A document goes if it is in another language with at least this probability.
CERTAIN = 0.95


def with_length(docs: DataFrame) -> DataFrame:
    """Bring `n_chars` in line with texts that a stage has cut."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: tuple[str, ...] | None = WANTED_LANGUAGES) -> DataFrame:
    """Drop documents without letters, and those that are certainly in a language that is not wanted.

    A text that could be in several languages, or that the model knows nothing
    of, stays. If all languages are wanted, none needs to be identified.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    if wanted is None:
        return docs
    other = ~F.col("lang_pred").isin(UNKNOWN, *wanted) & (F.col("score") >= CERTAIN)
    return identify_language(docs, fit_language_model(docs)).where(~other).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    own = F.struct("doc_id", "check")
    groups = near_duplicates(docs)
    alone = F.when(F.col("doc_id").isNull(), F.col("check"))
    kept = groups.groupBy("component_id", alone).agg(F.min(own).alias("__own")).select("__own")
    keyed = docs.withColumn("__own", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("check")))
    return keyed.join(kept, "__own", "left_semi").dropDuplicates(["__own"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; documents of which nothing is left go."""
    cut = remove_repeated_passages(docs)
    return with_length(cut.where("n_removed = 0 or n_removed < n_words").select(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return with_length(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its sequence and its place there."""
    return pack_documents(docs, Vocabulary(spark, tokenizer_file("byte_bpe_50k.json")), keep_ids=True)


STAGES = [
    ("languages", keep_wanted_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("mix", mix_to_weights),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
