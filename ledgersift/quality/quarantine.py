"""The quarantine table: one row per run, failed record and rule.

It is partitioned by run and feed. A rerun overwrites only its own partitions, so it is idempotent,
clears stale failures and leaves the history of other runs untouched.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.lineage import run_id, format_run_id
from ledgersift.functions.sql import any_of, literal, alias_expressions, one_of
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage_if_costly, staged
from ledgersift.quality.checks import ValidationContext
from ledgersift.quality.raw_rules import (
    BRONZE_RULES,
    get_required_feeds,
    evaluate_raw_rules,
)
from ledgersift.quality.registry import QUARANTINED, RULES, build_registry_table
from ledgersift.settings import Settings
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.warehouse import Warehouse

TABLE = "quality/quarantine_records"
SCHEMA = (
    "run_id STRING, source_table STRING, source_record_id STRING, record_key STRING, rule_id STRING, "
    "rule_name STRING, failure_reason STRING, severity STRING, disposition STRING, raw_record STRING, "
    "detected_at TIMESTAMP"
)
COLUMNS = tuple(column.split()[0] for column in SCHEMA.split(","))

_FAILURE_REASON_SQL = """CASE kind
    WHEN 'type_cast' THEN concat('Unreadable ', target_columns, ': "', raw_value, '"')
    WHEN 'duplicate' THEN concat('Another row has the same ', target_columns)
    WHEN 'relationship' THEN concat('No acceptable parent for ', target_columns)
    WHEN 'text_pii' THEN concat('Personal data in ', target_columns)
    WHEN 'ai_exclusion' THEN 'The case is under legal hold'
    ELSE concat('Missing or unacceptable ', target_columns) END"""


def raw_run_name(batch_id: int) -> str:
    """Return the run id for a batch's raw check failures, which is separate from its cleaning run."""
    return f"{format_run_id(batch_id)}-DQ"


class Quarantine:
    """Reads and writes the quarantine table of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._registry = build_registry_table(warehouse.spark)

    def replace_run(self, run: str, failures_df: DataFrame) -> None:
        """Overwrite a run's partition with ``failures_df``."""
        self._warehouse.write(
            f"{TABLE}/run_id={run}", self._records(failures_df), ["source_table"]
        )

    def replace_feed(self, run: str, feed: str, failures_df: DataFrame) -> None:
        """Overwrite one feed's partition of a run with ``failures_df``."""
        partition_path = f"{TABLE}/run_id={run}/source_table={feed}"
        self._warehouse.write(
            partition_path, self._records(failures_df).drop("source_table")
        )

    def replace_raw_runs(
        self, batch_ids: Iterable[int], failures_df: DataFrame
    ) -> None:
        """Overwrite the raw runs of several batches with ``failures_df`` in one write, clearing stale partitions."""
        runs = set(map(raw_run_name, batch_ids))
        partition_by = ["run_id", "source_table"]
        records = self._records(
            failures_df, f"concat({run_id('batch_id')}, '-DQ') AS run_id"
        )
        if not self._warehouse.exists(TABLE):
            self._warehouse.write_partitions(TABLE, records, partition_by)
            return
        with staged(records) as records:
            stale_df = (
                self.read()
                .where(one_of("run_id", runs))
                .select(*partition_by)
                .subtract(records.select(*partition_by))
            )
            for run, feed in stale_df.collect():
                self.replace_feed(run, feed, failures_df.limit(0))
            self._warehouse.write_partitions(TABLE, records, partition_by)

    def read(self) -> DataFrame:
        """Read the quarantine records of all runs."""
        return self._warehouse.read_or_empty(TABLE, SCHEMA).select(*COLUMNS)

    def read_run(self, run: str) -> DataFrame:
        """Read one run's records without listing the files of other runs."""
        return self._warehouse.read(TABLE, SCHEMA, partitions=[f"run_id={run}"]).select(
            *COLUMNS
        )

    def newest(self, limit: int = 100) -> DataFrame:
        """Return the most recently detected records, for quick inspection after a run."""
        return (
            self.read()
            .orderBy(
                F.desc("detected_at"), "source_table", "source_record_id", "rule_id"
            )
            .limit(limit)
        )

    def read_snapshot(self, snapshot: Snapshot) -> DataFrame:
        """Read the records written by the raw checks and by cleaning for each feed's batch in the snapshot."""
        feed_filters = (
            f"source_table = {literal(feed)} AND {one_of('run_id', [format_run_id(batch_id), raw_run_name(batch_id)])}"
            for feed, batch_id in snapshot.batches.items()
            if batch_id is not None
        )
        return self.read().where(any_of(feed_filters))

    def _records(self, failures_df: DataFrame, *extra_exprs: str) -> DataFrame:
        derived_exprs = {
            "failure_reason": _FAILURE_REASON_SQL,
            "severity": "'quarantine'",
            "detected_at": "current_timestamp()",
        }
        exprs = {
            name: derived_exprs.get(name, name) for name in COLUMNS if name != "run_id"
        }
        return failures_df.join(
            F.broadcast(self._registry), "rule_id", "left"
        ).selectExpr(*alias_expressions(exprs), *extra_exprs)


def quarantine_snapshot(
    snapshot: Snapshot,
    warehouse: Warehouse,
    settings: Settings,
    rules: Sequence[str] = BRONZE_RULES,
) -> DataFrame:
    """Validate one raw batch, write its failures as a run and return the stored records.

    Raises:
        SnapshotError: If the checked feeds do not share one batch. Nothing is written in that case.
    """
    run = raw_run_name(snapshot.only(get_required_feeds(rules)).common_batch())
    quarantine = Quarantine(warehouse)
    quarantine.replace_run(
        run,
        evaluate_raw_rules(ValidationContext(settings.run_date, snapshot.rows), rules),
    )
    return quarantine.read_run(run)


def get_blocked_records(failures_df: DataFrame) -> DataFrame:
    """Return the distinct ``source_table`` and ``source_record_id`` of blocking failures, excluding warnings."""
    warning_ids = [
        rule_id for rule_id, rule in RULES.items() if rule.disposition != QUARANTINED
    ]
    return (
        failures_df.where(f"NOT {one_of('rule_id', warning_ids)}")
        .select("source_table", "source_record_id")
        .distinct()
    )


def drop_blocked_records(df: DataFrame, feed: str, failures_df: DataFrame) -> DataFrame:
    """Drop a feed's rows whose record id is blocked by ``failures_df``, which may also be quarantine records."""
    blocked_df = get_blocked_records(
        failures_df.where(f"source_table = {literal(feed)}")
    )
    blocked_ids = stage_if_costly(
        blocked_df.selectExpr("source_record_id AS _source_record_id")
    )
    return lookup(df, blocked_ids, ["_source_record_id"], "anti").select(*df.columns)
