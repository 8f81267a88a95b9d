"""Evaluate many rules on a feed in a single pass over its rows.

A check is a SQL condition that is true for a failing row. Besides the raw columns it can use

* ``typed_<column>``, the value of a column that has a declared type,
* ``run_date``, and
* facts about other rows, which it lists in ``needs`` and which are joined on once per feed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from ledgersift.functions.lineage import record_key
from ledgersift.functions.reading import parse_as
from ledgersift.functions.sql import (
    json_object,
    matching_labels,
    literal,
    alias_expressions,
)
from ledgersift.functions.text import is_not_blank
from ledgersift.operators.frames import summarise, union_all
from ledgersift.operators.joins import LookupJoin, enrich
from ledgersift.operators.staging import stage_if_costly
from ledgersift.quality.registry import RULES, rule_ids
from ledgersift.sources.feeds import FEEDS


@dataclass(frozen=True)
class ValidationContext:
    """What a feed is judged against.

    Attributes:
        raw: The raw rows of a feed, by name.
        clean: The clean tables built so far.
        within: Columns that a row and its parent must share besides the key.
        prepared: The tables of facts that were computed once for several feeds.
    """

    run_date: date
    raw: Callable[[str], DataFrame]
    clean: Mapping[str, DataFrame] = field(default_factory=dict)
    within: tuple[str, ...] = ()
    prepared: Mapping["Fact", LookupJoin] = field(default_factory=dict)


@dataclass(frozen=True)
class Fact(ABC):
    """Something that a row learns from rows of ``feed``. Its columns start with ``alias``."""

    alias: str
    feed: str

    @property
    def found(self) -> str:
        """The condition that the other rows exist."""
        return f"({self.alias}_found IS NOT NULL)"

    @property
    def missing(self) -> str:
        """The condition that they don't."""
        return f"({self.alias}_found IS NULL)"

    def value(self, name: str) -> str:
        """The column that holds one of the fact's values."""
        return f"{self.alias}_{name}"

    @abstractmethod
    def lookup(self, around: ValidationContext) -> LookupJoin:
        """The table to be joined to the judged rows."""


@dataclass(frozen=True)
class RawParent(Fact):
    """The raw rows of ``feed`` that column ``via`` refers to and that meet ``where``.

    ``aggregates`` are pairs of a name and a SQL aggregate over them; a repeated parent is reduced
    to one row first, so it never multiplies its children.
    """

    via: str
    where: str = "true"
    aggregates: tuple[tuple[str, str], ...] = ()

    def lookup(self, around: ValidationContext) -> LookupJoin:
        (key,) = FEEDS[self.feed].key
        parents = around.raw(self.feed).where(f"{key} IS NOT NULL AND {self.where}")
        values = {
            self.value(name): sql for name, sql in (("found", "true"), *self.aggregates)
        }
        table = summarise(parents, [f"{key} AS {self.via}", *around.within], **values)
        # A condition may leave few parents or none. Their written size then saves a shuffle of all children.
        return LookupJoin(
            table if self.where == "true" else stage_if_costly(table),
            [self.via, *around.within],
        )


@dataclass(frozen=True)
class CleanParent(Fact):
    """The clean row of ``feed`` that column ``via`` refers to, with some of its ``columns``."""

    via: str
    columns: tuple[str, ...] = ()

    def lookup(self, around: ValidationContext) -> LookupJoin:
        (key,) = FEEDS[self.feed].key
        values = {self.value("found"): "true"} | {
            self.value(name): name for name in self.columns
        }
        return LookupJoin(
            around.clean[self.feed].selectExpr(
                *alias_expressions({self.via: key, **values})
            ),
            [self.via],
        )


@dataclass(frozen=True)
class DuplicateGroup(Fact):
    """The rows of the same feed that agree in the SQL ``columns``, nulls included, if there are several."""

    columns: tuple[str, ...]
    aggregates: tuple[tuple[str, str], ...] = ()

    def lookup(self, around: ValidationContext) -> LookupJoin:
        found = ("found", "IF(count(*) > 1, true, NULL)")
        values = {self.value(name): sql for name, sql in (found, *self.aggregates)}
        groups = summarise(
            around.raw(self.feed), [*self.columns, *around.within], **values
        )
        # Repeats are usually few, but only their written size proves that they can be broadcast.
        return LookupJoin(
            stage_if_costly(groups.where(self.found)),
            groups.columns[: -len(values)],
            nulls_match=True,
        )


def duplicate_group_for_rule(alias: str, rule_id: str) -> DuplicateGroup:
    """The rows that agree in a duplicate rule's columns; ``first_id`` is their smallest record id."""
    rule = RULES[rule_id]
    return DuplicateGroup(
        alias, rule.feed, rule.columns, (("first_id", "min(_source_record_id)"),)
    )


@dataclass(frozen=True)
class Check:
    """One layer's test of a registered rule. A row fails if ``fails`` is true; null passes."""

    rule_id: str
    fails: str
    needs: tuple[Fact, ...] = ()

    @property
    def feed(self) -> str:
        """The feed that it judges."""
        return RULES[self.rule_id].feed


def foreign_key_check(rule_id: str, parent: Fact, when: str = "true") -> Check:
    """The check that a row's parent exists, for rows that meet ``when``."""
    return Check(rule_id, f"{when} AND {parent.missing}", (parent,))


def cast_failed(column: str) -> str:
    """The condition that a column has text that yields no value."""
    return f"(typed_{column} IS NULL AND {is_not_blank(column)})"


TYPE_CHECKS = tuple(
    Check(rule_id, cast_failed(RULES[rule_id].columns[0]))
    for rule_id in rule_ids("silver", "type_cast")
)


def group_checks_by_feed(checks: Iterable[Check]) -> dict[str, list[Check]]:
    """Sort checks by the feed that they judge."""
    grouped: dict[str, list[Check]] = {}
    for check in checks:
        grouped.setdefault(check.feed, []).append(check)
    return grouped


def apply_checks(
    feed: str,
    rows: DataFrame,
    checks: Sequence[Check],
    around: ValidationContext,
    also_needs: Sequence[Fact] = (),
) -> DataFrame:
    """Add the typed values, the needed facts and ``_failed``, the comma-separated failed rules."""
    typed = {
        f"typed_{column}": parse_as(column, kind)
        for column, kind in FEEDS[feed].types.items()
    }
    rows = rows.selectExpr(
        "*", *alias_expressions({**typed, "run_date": literal(around.run_date)})
    )
    facts = dict.fromkeys(
        [*also_needs, *(fact for check in checks for fact in check.needs)]
    )
    informed = enrich(
        rows, [around.prepared.get(fact) or fact.lookup(around) for fact in facts]
    )
    conditions: dict[str, str] = {}
    for check in checks:
        earlier = conditions.get(check.rule_id)
        conditions[check.rule_id] = (
            f"{earlier} OR ({check.fails})" if earlier else f"({check.fails})"
        )
    return informed.selectExpr("*", f"{matching_labels(conditions)} AS _failed")


def evidence(rule_id: str) -> str:
    """The key and the judged values of a row as JSON; other, perhaps sensitive, values stay out."""
    rule = RULES[rule_id]
    return json_object(dict.fromkeys(FEEDS[rule.feed].key + rule.columns))


def failure_columns(
    feed: str, rule_id: str, raw_value: str, raw_record: str, rows: str
) -> list[str]:
    """The common layout of failures, from one SQL expression for each varying part."""
    return alias_expressions(
        {
            "source_table": literal(feed),
            "source_record_id": "_source_record_id",
            "record_key": record_key(FEEDS[feed].key),
            "batch_id": "_batch_id",
            "rule_id": rule_id,
            "raw_value": raw_value,
            "raw_record": raw_record,
            "failing_rows": rows,
        }
    )


def failures(
    feed: str, judged: DataFrame, checks: Sequence[Check], whole_row: bool = False
) -> DataFrame:
    """One row per judged row and rule that it fails. Only failing rows are rendered as JSON."""

    def per_rule(expression_of: Callable[[str], str]) -> str:
        ids = dict.fromkeys(check.rule_id for check in checks)
        branches = " ".join(
            f"WHEN {literal(rule_id)} THEN {expression_of(rule_id)}" for rule_id in ids
        )
        return f"CASE _rule {branches} END"

    raw_value = per_rule(lambda rule_id: RULES[rule_id].columns[-1])
    raw_record = json_object(FEEDS[feed].columns) if whole_row else per_rule(evidence)
    failed = judged.selectExpr(
        "*", "explode(IF(_failed = '', NULL, split(_failed, ','))) AS _rule"
    )
    return failed.selectExpr(
        *failure_columns(feed, "_rule", raw_value, raw_record, "1L")
    )


def deduplicate_failures(failure_frames: Iterable[DataFrame]) -> DataFrame:
    """Reduce failures to one finding per feed, batch, record id and rule.

    Of several failing rows, the smallest evidence is kept, so reruns give the same rows.
    """
    return summarise(
        union_all(failure_frames),
        ["source_table", "batch_id", "source_record_id", "rule_id"],
        record_key="min(record_key)",
        raw_value="min(raw_value)",
        raw_record="min(raw_record)",
        failing_rows="sum(failing_rows)",
    )
