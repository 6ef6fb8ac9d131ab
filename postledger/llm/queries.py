"""Jobs over the corpus tables of a folder: each takes (spark, folder) and returns a row for every row of its table.

They apply this package's operators with their usual settings to `documents`
(doc_id, text, lang, source), `embeddings` (vec_id, embedding) and `pages`
(page_id, url, html), and reduce the operators' texts and files to digests,
which are small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postledger.llm.archives import archive_pages, read_archives
from postledger.llm.collocations import collocations
from postledger.llm.language import fit_language_model, identify_language
from postledger.llm.link_trust import judge_urls
from postledger.llm.mixing import mix_sources
from postledger.llm.near_duplicates import near_duplicates
from postledger.llm.packing import pack_documents
from postledger.llm.repeated_passages import remove_repeated_passages
from postledger.llm.text_quality import fit_quality_model, score_quality
from postledger.llm.token_counts import count_tokens
from postledger.llm.vector_duplicates import near_duplicate_vectors
from postledger.llm.vector_search import nearest_vectors
from postledger.llm.vocabularies import Vocabulary
from postledger.session import new_workspace
from postledger.sources.tables import read_table

CONTEXT_TOKENS = 4096
#: A text counts as good from this score on. It is low, as a good text lost costs more than a poor one kept.
GOOD_ENOUGH = 0.3


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document before and after cutting passages that an earlier one holds, and a digest of those kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    vocabulary = Vocabulary(spark, tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(read_table(spark, folder, "documents"), vocabulary)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 100 = 0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    vocabulary = Vocabulary(spark, tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary, new_workspace(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block, by rules on their urls or else by their hosts' links."""
    return judge_urls(read_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold of each, as read back from the files."""
    records = read_archives(archive_pages(read_table(spark, folder, "pages")), with_data=False)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that a third of the documents is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_language_model(docs.where(~F.coalesce("held_out", F.lit(False))))
    return identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that cosines of 0.95 or more hold together."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.95)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles or more."""
    return near_duplicates(read_table(spark, folder, "documents"), 85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, by a model that a fifth of the documents is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    model = fit_quality_model(docs, read_table(spark, folder, "labels").where(~held_out), metadata=("n_chars",))
    scored = score_quality(docs, model, metadata=("n_chars",))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words hold together most firmly."""
    return collocations(read_table(spark, folder, "documents"))
