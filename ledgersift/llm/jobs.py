"""Apply each operator, with its production parameters, to a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding). The jobs produce row-level reports, with digests in place of texts
and token ids. To get the cleaned rows, call the operators directly or run ``corpus_pipeline.py``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.exact_dedup import find_exact_duplicates
from ledgersift.llm.license_scan import scan_licenses
from ledgersift.llm.line_dedup import LineRule, drop_frequent_lines
from ledgersift.llm.mixing import assign_cyclic_weights, plan_mix
from ledgersift.llm.packing import pack_by_retrieval
from ledgersift.llm.quality import CompressionClassifier
from ledgersift.llm.sharding import assign_shards
from ledgersift.llm.simhash import find_near_duplicates
from ledgersift.llm.substring_dedup import remove_repeated_strings
from ledgersift.llm.tokens import Vocabulary
from ledgersift.llm.top_k import quantize, top_k

QUALITY_THRESHOLD = 0.7
LINE_RULE = LineRule(min_documents=10, min_length=1)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
REPEAT_BYTES = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
NUM_SHARDS = 8
QUERY_EVERY, NEIGHBOURS, VECTOR_SCALE = 50, 5, 256


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def train_quality_classifier(docs: DataFrame, source_dir: str) -> CompressionClassifier:
    """Train the quality classifier on 75% of the labels, holding out the rest for evaluation."""
    return CompressionClassifier.fit(
        docs, read_table(docs.sparkSession, source_dir, "labels").where(~_is_held_out())
    )


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan the production mix: cyclic source weights of 5, 2 and 1, a budget of 150% of all words, at most two copies."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with production settings and checksum each piece. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_by_retrieval(
        docs, Vocabulary.from_file(docs.sparkSession, path, END_ID), WINDOW
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "text_sha256", F.sha2(_text_or_empty(), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def frequent_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they occur in ten or more documents."""
    cleaned = drop_frequent_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), LINE_RULE
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def repeated_string_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the bytes removed from each document as part of a 50-byte substring found in an earlier document."""
    return remove_repeated_strings(
        read_table(spark, source_dir, "documents"), REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the licences detected in each document, with the coverage and spans of every match."""
    return scan_licenses(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "array_sort(array_distinct(matches.license)) AS licenses",
        "coalesce(array_max(matches.coverage), 0D) AS best_coverage",
        "matches",
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, keeping related documents adjacent."""
    return pack_documents(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    ).drop("ids")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = quantize(read_table(spark, source_dir, "embeddings"), VECTOR_SCALE)
    return top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and the target for its source."""
    return plan_production_mix(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "inclusion",
    )


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, whose row counts differ by at most one."""
    doc_metadata = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    docs = read_table(spark, source_dir, "documents")
    scored = train_quality_classifier(docs, source_dir).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
