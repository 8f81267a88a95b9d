"""Audit the stored mart, for example after an interrupted refresh."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgersift.functions.sql import literal, one_of
from ledgersift.gold.build import read_gold, table_name
from ledgersift.gold.models import CASE_FACTS, DOCUMENT_MODEL, MART, MODELS
from ledgersift.gold.schemas import get_declared_schema
from ledgersift.operators.frames import (
    constant_table,
    empty_table,
    stack_tables,
    summarise,
)
from ledgersift.operators.joins import lookup
from ledgersift.sources.warehouse import Warehouse
from ledgersift.validation.gold_checks import surplus_items
from ledgersift.validation.inspection import Inspection, save_report

_ROW_CHECKS = ("stale_batch", "unknown_case", *CASE_FACTS)


def audit_mart(warehouse: Warehouse) -> DataFrame:
    """For each model, count stale rows, orphaned case facts and documents out of sync with a fact table.

    Reads only the Gold tables and modifies none of them. Results are saved to ``validation/stored_mart``,
    which also reports schema mismatches, cases without a document and documents without a case.
    A model that is missing or lacks its declared columns is treated as empty in the other checks.
    """
    spark = warehouse.spark
    stored_models = read_gold(
        warehouse, [name for name in MART if warehouse.is_complete(table_name(name))]
    )
    stored_types = {
        (name, column): dtype
        for name, df in stored_models.items()
        for column, dtype in df.dtypes
    }
    column_types = [
        (
            name,
            field.name,
            field.dataType.simpleString(),
            stored_types.get((name, field.name)),
        )
        for name in MART
        for field in StructType.fromDDL(get_declared_schema(name))
    ]
    invalid_models = {
        name
        for name, _, declared_type, stored_type in column_types
        if stored_type != declared_type
    }
    gold = {
        name: (
            empty_table(spark, get_declared_schema(name))
            if name in invalid_models
            else stored_models[name]
        )
        for name in MART
    }

    sample_columns = ("column_name", "declared_type", "stored_type")
    schema_df = constant_table(spark, ("table_name", *sample_columns), column_types)
    inspections = [
        Inspection(
            MART,
            schema_df,
            {"declared_columns": "NOT (stored_type <=> declared_type)"},
            sample_columns,
        ),
        _inspect_stale_rows(gold),
        *_inspect_unmatched_cases(gold),
        _inspect_outdated_documents(gold),
    ]
    results_df = save_report(warehouse, "stored_mart", inspections).results.where(
        one_of("check_name", _ROW_CHECKS)
    )
    return results_df.selectExpr(
        "table_name AS model", "check_name", "checked_rows", "violations", "passed"
    )


def _inspect_stale_rows(gold: Mapping[str, DataFrame]) -> Inspection:
    batch_ids_df = stack_tables(gold, "batch_id")
    latest_batch_id = batch_ids_df.selectExpr("max(batch_id)").first()[0]
    return Inspection(
        MART,
        batch_ids_df,
        {"stale_batch": f"NOT (batch_id <=> {literal(latest_batch_id)})"},
        ["batch_id"],
    )


def _inspect_unmatched_cases(gold: Mapping[str, DataFrame]) -> list[Inspection]:
    cases_df = gold["dim_case"].selectExpr("case_id", "true AS is_known").distinct()
    facts_df = lookup(
        stack_tables({name: gold[name] for name in CASE_FACTS}, "case_id"),
        cases_df,
        ["case_id"],
    )
    coverage_df = (
        gold[DOCUMENT_MODEL]
        .selectExpr("case_id", "true AS has_document")
        .distinct()
        .join(cases_df, "case_id", "full")
    )
    return [
        Inspection(
            CASE_FACTS, facts_df, {"unknown_case": "is_known IS NULL"}, ["case_id"]
        ),
        Inspection(
            [DOCUMENT_MODEL],
            coverage_df,
            {"same_cases": "is_known IS NULL OR has_document IS NULL"},
            coverage_df.columns,
        ),
    ]


def _inspect_outdated_documents(gold: Mapping[str, DataFrame]) -> Inspection:
    mismatches_df = summarise(
        surplus_items(gold).where("surplus != 0"),
        ["case_id"],
        facts="collect_set(fact)",
    )
    pages_df = (
        gold[DOCUMENT_MODEL]
        .select(*MODELS[DOCUMENT_MODEL].key)
        .join(mismatches_df, "case_id", "left")
    )
    violations = {
        fact: f"array_contains(facts, {literal(fact)})" for fact in CASE_FACTS
    }
    return Inspection(
        [DOCUMENT_MODEL], pages_df, violations, MODELS[DOCUMENT_MODEL].key
    )
