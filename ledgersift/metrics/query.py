"""Metric views and the queries that run against them.

A view declares a source model, its many-to-one references, and measures. A query joins only the
references whose fields it uses, and pushes filters on source columns below the joins.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.errors import PolicyError
from ledgersift.functions.sql import Scalar, alias_expressions
from ledgersift.gold.build import table_name
from ledgersift.gold.models import MODELS
from ledgersift.operators.frames import summarise
from ledgersift.operators.joins import LookupJoin, enrich
from ledgersift.sources.warehouse import Warehouse

CURRENCY_COLUMN = "currency_code"


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate expression. Monetary measures (``is_money``) are only valid within a single currency."""

    sql: str
    is_money: bool = False


ROW_COUNT = Measure("count(*)")
AMOUNT_TOTAL = Measure("sum(amount)", is_money=True)
AMOUNT_AVERAGE = Measure(
    "try_divide(double(sum(amount)), count(amount))", is_money=True
)


@dataclass(frozen=True)
class ModelReference:
    """A many-to-one reference from a view to another model.

    Attributes:
        on: Maps each foreign key column in the view to its join key in ``model``.
        fields: Maps each field added to the view to its source column in ``model``.
    """

    model: str
    on: Mapping[str, str]
    fields: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """Aliased SQL expressions for the join keys and fields selected from ``model``."""
        return alias_expressions({**self.on, **self.fields})


@dataclass(frozen=True)
class MetricView:
    """A source ``model`` extended with fields joined from ``references``, ``computed`` columns and measures."""

    model: str
    references: tuple[ModelReference, ...] = ()
    measures: Mapping[str, Measure] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)

    def references_for(self, fields: Collection[str] | None) -> list[ModelReference]:
        """Return the references that provide any of ``fields``, or all references if ``fields`` is ``None``."""
        return [
            ref
            for ref in self.references
            if fields is None or not ref.fields.keys().isdisjoint(fields)
        ]

    def rows(
        self,
        gold: Mapping[str, DataFrame],
        fields: Collection[str] | None = None,
        where: Sequence["Filter"] = (),
    ) -> DataFrame:
        """Apply filters on source columns, then left-join the required references. Unmatched references give nulls."""
        lookups = [
            LookupJoin(gold[ref.model].selectExpr(*ref.columns), list(ref.on))
            for ref in self.references_for(fields)
        ]
        source = gold[self.model].selectExpr("*", *alias_expressions(self.computed))
        source_filters = [
            predicate for predicate in where if predicate.field in source.columns
        ]
        return enrich(
            apply_filters(source, source_filters), lookups, MODELS[self.model].key
        )

    def query(self, mart: Warehouse) -> str:
        """Build the SQL equivalent of :meth:`rows` over the stored models, with all references and no filters."""
        joins = (
            f"LEFT JOIN (SELECT {', '.join(ref.columns)} FROM {mart.relation(table_name(ref.model))}) "
            f"USING ({', '.join(ref.on)})"
            for ref in self.references
        )
        columns = ", ".join(["*", *alias_expressions(self.computed)])
        return f"SELECT {columns} FROM {mart.relation(table_name(self.model))} {' '.join(joins)}"


@dataclass(frozen=True)
class Filter:
    """A predicate on one field; build it with :meth:`equals`, :meth:`one_of` or :meth:`between`."""

    field: str
    operator: str
    values: tuple[Scalar, ...]

    @classmethod
    def equals(cls, field: str, value: Scalar) -> "Filter":
        """Create an equality filter."""
        return cls(field, "equals", (value,))

    @classmethod
    def one_of(cls, field: str, *values: Scalar) -> "Filter":
        """Create an ``IN`` filter."""
        return cls(field, "in", values)

    @classmethod
    def between(cls, field: str, low: Scalar, high: Scalar) -> "Filter":
        """Create a range filter with inclusive bounds."""
        return cls(field, "between", (low, high))

    def __post_init__(self) -> None:
        valid_arity = {
            "equals": len(self.values) == 1,
            "in": len(self.values) >= 1,
            "between": len(self.values) == 2,
        }
        if not valid_arity.get(self.operator):
            raise PolicyError(
                f"There is no operator '{self.operator}' for {len(self.values)} values."
            )

    @property
    def fixes_one_value(self) -> bool:
        """Whether the filter restricts the field to a single value."""
        return len(set(self.values)) == 1

    def condition(self) -> Column:
        """Return the filter as a boolean column. Values are bound as literals, never interpolated into SQL."""
        column = F.col(self.field)
        return (
            column.between(*self.values)
            if self.operator == "between"
            else column.isin(list(self.values))
        )


@dataclass(frozen=True)
class Query:
    """An aggregate query on a metric view, with measures, grouping fields (``by``) and filters (``where``)."""

    view: MetricView
    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Sequence[Filter] = ()

    @property
    def fields(self) -> set[str]:
        """The fields used for grouping or filtering."""
        return {*self.by, *(predicate.field for predicate in self.where)}

    @property
    def models(self) -> list[str]:
        """The Gold models that :meth:`run` reads."""
        return [
            self.view.model,
            *(ref.model for ref in self.view.references_for(self.fields)),
        ]

    def run(self, gold: Mapping[str, DataFrame]) -> DataFrame:
        """Run the query and return one row per non-empty group."""
        df = self.view.rows(gold, self.fields, self.where)
        return aggregate(df, self.view.measures, self.measures, self.by, self.where)


def aggregate(
    df: DataFrame,
    available_measures: Mapping[str, Measure],
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Sequence[Filter] = (),
) -> DataFrame:
    """Filter ``df`` and compute the requested ``measures`` per group.

    Raises:
        PolicyError: If a measure or field is unknown, or if an amount could mix currencies.
    """
    validate_measures(available_measures, measures, by, where)
    if unknown := sorted(
        {*by, *(predicate.field for predicate in where)} - set(df.columns)
    ):
        raise PolicyError(f"Unknown fields: {', '.join(unknown)}")
    return summarise(
        apply_filters(df, where),
        by,
        **{name: available_measures[name].sql for name in measures},
    )


def validate_measures(
    available_measures: Mapping[str, Measure],
    measures: Sequence[str],
    by: Sequence[str],
    where: Sequence[Filter],
) -> None:
    """Raise :class:`PolicyError` if ``measures`` is empty, names an unknown measure or could mix currencies."""
    if not measures:
        raise PolicyError("Name at least one measure.")
    if unknown := sorted(set(measures) - available_measures.keys()):
        raise PolicyError(f"Unknown measures: {', '.join(unknown)}")
    is_single_currency = CURRENCY_COLUMN in by or any(
        predicate.field == CURRENCY_COLUMN and predicate.fixes_one_value
        for predicate in where
    )
    if not is_single_currency and any(
        available_measures[name].is_money for name in measures
    ):
        raise PolicyError(
            f"Amounts must be grouped by {CURRENCY_COLUMN} or filtered to a single one."
        )


def apply_filters(df: DataFrame, where: Sequence[Filter]) -> DataFrame:
    """Return the rows that match all filters."""
    for predicate in where:
        df = df.where(predicate.condition())
    return df
