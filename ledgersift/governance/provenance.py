"""Trace case document lineage back to source records, files and batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.dates import from_utc_ntz
from ledgersift.functions.sql import literal
from ledgersift.gold.documents import FACT_BY_LIST_FIELD, item_key, explode_fact_items
from ledgersift.gold.models import CASE_FACTS, DOCUMENT_MODEL, MODELS
from ledgersift.operators.frames import stack_tables, union_all
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage
from ledgersift.validation.inspection import Inspection

TRACED_MODELS = (DOCUMENT_MODEL, *CASE_FACTS)
TRACED_FEEDS = (*(MODELS[name].source_feed for name in TRACED_MODELS), "transactions")

_SOURCE_RECORD_KEY = ["source_table", "source_record_id"]


def trace_document_lineage(
    gold: Mapping[str, DataFrame],
    silver: Mapping[str, DataFrame],
    case_id: str | None = None,
) -> DataFrame:
    """Return each document's source records with batch, file and ingest time, optionally for one case.

    Each item is joined to its fact row, whose source references resolve to Silver rows with lineage
    metadata. ``fact`` and ``item_key`` identify the item. Unresolved lineage columns are null.
    """
    if case_id is not None:
        gold = {
            name: gold[name].where(F.col("case_id") == case_id)
            for name in TRACED_MODELS
        }
    join_keys = ["case_id", "fact", "item_key"]

    def select_item_keys(df: DataFrame, fact: str, *extra_columns: str) -> DataFrame:
        return df.selectExpr(
            "case_id", f"{literal(fact)} AS fact", item_key(fact), *extra_columns
        )

    items = union_all(
        select_item_keys(explode_fact_items(gold[DOCUMENT_MODEL], fact), fact)
        for fact in CASE_FACTS
    ).distinct()
    facts = union_all(
        select_item_keys(gold[fact], fact, "source_references") for fact in CASE_FACTS
    )
    # A linked payment has two sources: the link record referenced by the fact, and the transaction itself.
    payment_ref_expr = (
        "struct('transactions' AS source_table, item_key[0] AS source_record_id)"
    )
    is_payment = f"fact = {literal(FACT_BY_LIST_FIELD['transactions'])}"
    references_expr = f"inline_outer(IF({is_payment}, array_append(source_references, {payment_ref_expr}), source_references))"
    item_sources = items.join(facts, join_keys, "left").selectExpr(
        *join_keys, references_expr
    )
    case_sources = (
        gold[DOCUMENT_MODEL]
        .where("page_no = 1")
        .selectExpr("case_id", "inline_outer(source_references)")
    )

    ingest_metadata = stack_tables(
        {feed: silver[feed] for feed in TRACED_FEEDS},
        "_source_record_id AS source_record_id",
        "_batch_id AS batch_id",
        "_source_file AS source_file",
        f"{from_utc_ntz('_ingest_ts')} AS ingest_ts",
    )
    source_records = stage(union_all([item_sources, case_sources], fill_missing=True))
    lineage_df = lookup(
        source_records,
        ingest_metadata.withColumnRenamed("table_name", "source_table"),
        _SOURCE_RECORD_KEY,
    )
    return lineage_df.select(
        "case_id",
        *_SOURCE_RECORD_KEY,
        "batch_id",
        "source_file",
        "ingest_ts",
        "fact",
        "item_key",
    )


def validate_lineage(lineage_df: DataFrame) -> Inspection:
    """Check that every document and item resolves to a source record."""
    return Inspection(
        [DOCUMENT_MODEL],
        lineage_df,
        {"has_source": "batch_id IS NULL"},
        ["case_id", "fact", "item_key"],
    )
