"""Validate a feed once, and derive its clean rows, failures and removal reasons from the result."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ledgersift.functions.lineage import LINEAGE_COLUMNS, record_hash
from ledgersift.functions.sql import any_of, holds, matching_labels, alias_expressions
from ledgersift.functions.text import blank
from ledgersift.operators.frames import summarise
from ledgersift.operators.staging import repartition_small_scan, staged
from ledgersift.quality import checks
from ledgersift.quality.checks import Check, ValidationContext
from ledgersift.silver.cleaning import CleaningSpec
from ledgersift.sources.feeds import FEEDS

KEPT = "kept"


@dataclass(frozen=True)
class Verdicts:
    """Validation results for a feed: its raw rows, annotated with the rules they fail."""

    cleaning: CleaningSpec
    applied: Sequence[Check]
    rows: DataFrame

    @classmethod
    def of(
        cls,
        spec: CleaningSpec,
        context: ValidationContext,
        subset: Sequence[Check] | None = None,
    ) -> "Verdicts":
        """Apply all checks in ``spec``, or just ``subset``, in which case only :meth:`failures` is usable."""
        df = repartition_small_scan(context.raw(spec.feed))
        if derived_key_exprs := {
            name: expr for name, expr in spec.clean_key.items() if name != expr
        }:
            df = df.selectExpr("*", *alias_expressions(derived_key_exprs))
        applied_checks = spec.all_checks if subset is None else subset
        duplicate_checks = (
            [spec.same_key] if subset is None and not spec.latest_by else []
        )
        return cls(
            spec,
            applied_checks,
            checks.apply_checks(
                spec.feed, df, applied_checks, context, duplicate_checks
            ),
        )

    def failures(self) -> DataFrame:
        """Return one row per raw row and failed rule, including the full raw record."""
        return checks.failures(
            self.cleaning.feed, self.rows, self.applied, whole_row=True
        )

    def clean(self) -> DataFrame:
        """Return the cleaned table with lineage columns."""
        columns = self._clean_columns()
        if not self.cleaning.latest_by:
            return self.rows.where(self._is_sound()).selectExpr(*columns)
        version_expr = f"struct({', '.join(self.cleaning.latest_by)}, struct({', '.join(columns)}) AS row)"
        per_key_df = self._per_key(
            _latest=f"max(IF({self._is_sound()}, {version_expr}, NULL))"
        )
        return per_key_df.where("NOT _any_failed").select("_latest.row.*")

    @contextmanager
    def staged(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the results of :meth:`clean` and :meth:`failures` from a single evaluation.

        Unless ``latest_by`` is set, raw values are staged only for failing rows.
        """
        if self.cleaning.latest_by:
            with staged(self.rows) as df:
                yield replace(self, rows=df).clean(), replace(self, rows=df).failures()
            return
        failure_columns = [
            *FEEDS[self.cleaning.feed].columns,
            "_source_record_id",
            "_batch_id",
            "_failed",
        ]
        combined_df = self.rows.selectExpr(
            f"IF({self._is_sound()}, struct({', '.join(self._clean_columns())}), NULL) AS clean",
            f"IF(_failed != '', struct({', '.join(failure_columns)}), NULL) AS failing",
        )
        with staged(combined_df) as df:
            clean_df, failed_df = (
                df.where(f"{column} IS NOT NULL").select(f"{column}.*")
                for column in df.columns
            )
            yield clean_df, replace(self, rows=failed_df).failures()

    def outcomes(self) -> DataFrame:
        """Return ``outcome`` and ``row_count``; each raw row counts once, as kept or under its first removal reason."""
        reasons_expr = f"concat_ws(',', nullif(_failed, ''), nullif({matching_labels(self._faults())}, ''), '{KEPT}')"
        outcome_exprs = [
            f"substring_index({reasons_expr}, ',', 1) AS outcome",
            "1L AS row_count",
        ]
        if not self.cleaning.latest_by:
            return self.rows.selectExpr(*outcome_exprs)
        counts_by_outcome = (
            "IF(_any_failed, map('another_version_failed', _sound_rows), "
            f"map('{KEPT}', 1L, 'superseded_version', _sound_rows - 1))"
        )
        valid_counts_df = self._per_key().selectExpr(
            f"explode({counts_by_outcome}) AS (outcome, row_count)"
        )
        invalid_counts_df = self.rows.where(f"NOT {self._is_sound()}").selectExpr(
            *outcome_exprs
        )
        return invalid_counts_df.unionByName(valid_counts_df.where("row_count > 0"))

    def _clean_columns(self) -> list[str]:
        lineage_exprs = {name: name for name in LINEAGE_COLUMNS}
        if "_record_hash" not in self.rows.columns:
            lineage_exprs["_record_hash"] = record_hash(
                FEEDS[self.cleaning.feed].columns
            )
        return alias_expressions(self.cleaning.projection | lineage_exprs)

    def _per_key(self, **aggregates: str) -> DataFrame:
        """Aggregate by key, keeping only keys with at least one valid row."""
        per_key_df = summarise(
            self.rows,
            list(self.cleaning.clean_key),
            _any_failed="bool_or(_failed != '')",
            _sound_rows=f"count_if({self._is_sound()})",
            **aggregates,
        )
        return per_key_df.where("_sound_rows > 0")

    def _faults(self) -> dict[str, str]:
        """Return the SQL conditions, keyed by reason, that reject a row even if it fails no rule."""
        conditions = {"blank_key": any_of(map(blank, self.cleaning.clean_key))}
        if not self.cleaning.latest_by:
            conditions["repeated_key"] = self.cleaning.same_key.found
        for column, predicate in self.cleaning.required.items():
            conditions[f"missing_{column}"] = f"NOT {holds(predicate)}"
        return conditions

    def _is_sound(self) -> str:
        return f"(_failed = '' AND NOT {any_of(self._faults().values())})"
