"""Gold model definitions and their standard metadata columns."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.functions.lineage import format_run_id
from ledgersift.functions.sql import literal, alias_expressions
from ledgersift.gold import case_facts, consumer, dimensions, documents

QUALITY_COLUMNS = ("quality_status", "warning_flags")
PROVENANCE_COLUMNS = (
    "pipeline_run_id",
    "batch_id",
    "last_refreshed_at",
    "source_references",
    "usage_restrictions",
)


@dataclass(frozen=True)
class Model:
    """Definition of a Gold table.

    Attributes:
        build: Builder function. Its name is the model name and its parameters name the input tables.
        key: Primary key columns.
        audience: ``investigators``, ``customers`` or ``assistants``.
        multiplies_rows: Whether the output can have more rows than all inputs combined.
        rolls_up: Models that are written first and passed to the builder when published with this one.
    """

    build: Callable[..., DataFrame]
    key: tuple[str, ...]
    audience: str = "investigators"
    multiplies_rows: bool = False
    rolls_up: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The model's table name."""
        return self.build.__name__

    @property
    def source_feed(self) -> str:
        """The Silver table that the model's rows originate from."""
        primary_input = self.inputs[0]
        return (
            MODELS[primary_input].source_feed
            if primary_input in MODELS
            else primary_input
        )

    @property
    def usage_restrictions(self) -> str:
        """The usage label. Only models built for AI assistants may be exposed to them."""
        return "ai_allowed" if self.audience == "assistants" else "internal_only"

    @property
    def lookup_column(self) -> str:
        """The column that readers filter on. Files are sorted by it to enable data skipping."""
        return "customer_id" if self.audience == "customers" else self.key[0]

    @property
    def inputs(self) -> list[str]:
        """The names of the model's Silver and Gold input tables."""
        return inspect.getfullargspec(self.build).args

    def with_metadata(self, df: DataFrame, batch_id: int | None) -> DataFrame:
        """Add the standard metadata columns to a builder's output."""
        empty_flags_expr = "CAST(array() AS ARRAY<STRING>)"
        flags_expr = (
            f"coalesce(warning_flags, {empty_flags_expr})"
            if "warning_flags" in df.columns
            else empty_flags_expr
        )
        source_expr = f"struct({literal(self.source_feed)} AS source_table, _source_record_id AS source_record_id)"
        metadata = {
            "quality_status": f"IF(size({flags_expr}) > 0, 'partial', 'pass')",
            "warning_flags": flags_expr,
            "pipeline_run_id": f"string({literal(None if batch_id is None else format_run_id(batch_id))})",
            "batch_id": f"bigint({literal(batch_id)})",
            "last_refreshed_at": "current_timestamp()",
            "source_references": f"IF(_source_record_id IS NULL, array(), array({source_expr}))",
            "usage_restrictions": literal(self.usage_restrictions),
        }
        business_columns = [
            name
            for name in df.columns
            if name not in ("warning_flags", "_source_record_id")
        ]
        return df.selectExpr(*business_columns, *alias_expressions(metadata))


_CASE_FACTS = (
    Model(case_facts.fact_case_transaction, ("case_id", "transaction_id")),
    Model(
        case_facts.fact_authorization_attempt,
        ("case_id", "attempt_id"),
        multiplies_rows=True,
    ),
    Model(case_facts.fact_dispute, ("case_id", "dispute_id"), multiplies_rows=True),
    Model(
        case_facts.fact_chargeback, ("case_id", "chargeback_id"), multiplies_rows=True
    ),
    Model(case_facts.fact_fraud_alert, ("case_id", "alert_id"), multiplies_rows=True),
    Model(case_facts.fact_investigation_note, ("case_id", "note_id")),
    Model(case_facts.fact_case_party_summary, ("case_id", "party_type", "role")),
)
_MART = (
    Model(dimensions.dim_date, ("date_key",)),
    Model(dimensions.dim_channel, ("channel_code",)),
    Model(dimensions.dim_dispute_reason, ("reason_code",)),
    Model(dimensions.dim_currency, ("currency_code",)),
    Model(dimensions.dim_merchant, ("merchant_id",)),
    *_CASE_FACTS,
    Model(
        dimensions.dim_case,
        ("case_id",),
        rolls_up=tuple(fact.name for fact in _CASE_FACTS),
    ),
    Model(consumer.dim_consumer_account, ("account_id",), "customers"),
    Model(consumer.dim_consumer_card, ("card_id",), "customers"),
    Model(consumer.fact_consumer_transaction, ("transaction_id",), "customers"),
    Model(consumer.fact_consumer_dispute, ("dispute_id",), "customers"),
    Model(documents.investigation_context, ("case_id", "page_no"), "assistants"),
)

MODELS = {model.name: model for model in _MART}
MART = tuple(MODELS)
CASE_FACTS = tuple(model.name for model in _CASE_FACTS)
CONSUMER_MODELS = tuple(model.name for model in _MART if model.audience == "customers")
CODE_DIMENSIONS = (
    "dim_date",
    "dim_channel",
    "dim_dispute_reason",
    "dim_currency",
    "dim_merchant",
)
DOCUMENT_MODEL = "investigation_context"
