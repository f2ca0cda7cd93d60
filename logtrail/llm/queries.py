"""The corpus operators over the tables of a folder, one function each.

Each takes a session and the folder with ``documents``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.llm import (
    centroids,
    collocations,
    credentials,
    exact_copies,
    fingerprints,
    main_text,
    mixing,
    packing,
    personal_data,
    quality,
    similar_sets,
    token_files,
)
from logtrail.session import scratch_path
from logtrail.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_file() -> str:
    """The byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.similar_groups(_table(spark, base, "documents"), words=3, percent=90)


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_copies.find_copies(_table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"), tokenizer_file())


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return (mixing.plan_mix(_table(spark, base, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def tokenized_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids, written to binary files and read back."""
    path = scratch_path(spark, "tokens")
    files = token_files.write_token_files(_table(spark, base, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, files, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, base, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.learn_scores(pages)).withColumn("n_chars", F.length("text").cast("bigint"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_table(spark, base, "documents"), personal_data.fit_span_model())


def document_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, with a digest of the spans that need no context."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strong = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return (credentials.find_credentials(_table(spark, base, "documents"))
            .select("doc_id", *(count(k) for k in credentials.STRONG), F.sha2(written(strong), 256).alias("base_sha256"),
                    written(F.col("spans")).alias("spans")))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.compare_with_edited(_table(spark, base, "documents"))


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 firmest phrases of two or three words of each language."""
    return collocations.collocations(_table(spark, base, "documents"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's cluster after ten rounds with eight centroids."""
    return centroids.cluster_vectors(_table(spark, base, "embeddings"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores by neighbours from three quarters of the labels, chosen by a checksum of the id."""
    documents = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(documents, _table(spark, base, "labels").filter(~held_out))
    return (quality.score_quality(documents, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))
