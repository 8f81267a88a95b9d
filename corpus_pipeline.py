"""Build packed training sequences from raw documents: ``python corpus_pipeline.py SOURCE_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. Every stage except the last preserves its input columns.

Edge cases follow the underlying operators: the quality filter drops null and empty text, line
deduplication drops rows with a null ID, and near-duplicate removal drops duplicate rows.
Nulls in other columns and any extra columns pass through. Empty input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm import jobs
from ledgersift.llm.line_dedup import drop_frequent_lines
from ledgersift.llm.mixing import apply_mix
from ledgersift.llm.simhash import drop_near_duplicates
from ledgersift.operators.staging import stage, staged
from ledgersift.session import build_session


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the labels in ``source_dir``."""
    return jobs.train_quality_classifier(docs, source_dir).keep_good(
        docs, jobs.QUALITY_THRESHOLD
    )


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Boilerplate-only documents become empty."""
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    cleaned = drop_frequent_lines(
        docs.select("doc_id", "text", passthrough), jobs.LINE_RULE
    )
    row = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Empty documents form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Downsample or upsample each source to meet its target. Upsampled copies keep the original ID."""
    return apply_mix(docs, jobs.plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize all rows, including upsampled copies, and return the packed sequence segments with their IDs."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_frequent_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the documents in ``source_dir``, materializing each result to shared storage."""
    docs = jobs.read_table(spark, source_dir, "documents")
    *preprocessing_stages, (_, final_stage_fn) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage_fn in preprocessing_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    staged(stage_fn(spark, docs, source_dir))
                )
        return stage(final_stage_fn(spark, docs, source_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents for training."
    )
    parser.add_argument(
        "source_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.source_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
