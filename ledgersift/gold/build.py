"""Build Gold models from Silver tables in dependency order."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgersift.concurrency import (
    run_in_dependency_order,
    map_in_parallel,
    resolve_dependencies,
)
from ledgersift.errors import SnapshotError
from ledgersift.gold.models import MART, MODELS
from ledgersift.governance.leaks import check_no_identifying_fields
from ledgersift.operators.frames import stack_tables, summarise
from ledgersift.operators.staging import stage, stage_if_costly
from ledgersift.settings import Settings
from ledgersift.silver.build import derive_silver, snapshot_for, read_silver_if_exists
from ledgersift.sources.snapshot import Snapshot
from ledgersift.sources.warehouse import Warehouse

Batches = Mapping[str, int | None]

# Identifiers that consumer models need to determine row ownership.
OWNERSHIP_COLUMNS = ("customer_id", "account_id", "card_id")


def table_name(model: str) -> str:
    """Return the warehouse table name for a model."""
    return f"gold/{model}"


def get_silver_inputs(models: Iterable[str]) -> list[str]:
    """Return the models' upstream Silver tables, listing each once per model that reads it."""
    return [
        name
        for model in _resolve_model_dependencies(models)
        for name in MODELS[model].inputs
        if name not in MODELS
    ]


def load_source_snapshot(
    spark: SparkSession,
    source_dir: str,
    models: Collection[str],
    also: Collection[str] = (),
) -> Snapshot:
    """Load the latest raw snapshot needed to build ``models`` and the Silver tables in ``also``."""
    source_feeds = [MODELS[name].source_feed for name in models]
    return snapshot_for(
        spark, source_dir, [*source_feeds, *also], looked_up=get_silver_inputs(models)
    )


def load_silver_inputs(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    models: Collection[str],
    also: Collection[str] = (),
) -> tuple[dict[str, DataFrame], Batches]:
    """Return the Silver inputs of ``models`` and the extra tables in ``also``, with their batch IDs.

    Tables are read from the source if stored there, and otherwise derived from its raw feeds.
    """
    feeds = [*get_silver_inputs(models), *also]
    if stored_tables := read_silver_if_exists(spark, source_dir, feeds):
        return stored_tables, _require_common_batch(stored_tables)
    snapshot = load_source_snapshot(spark, source_dir, models, also)
    return derive_silver(snapshot, settings, feeds), snapshot.batches


def read_gold_if_exists(
    spark: SparkSession, source_dir: str, models: Collection[str]
) -> dict[str, DataFrame] | None:
    """Read the models from the source, or return ``None`` if it is an export or contains none of them."""
    source = Warehouse(spark, source_dir)
    return read_gold(source, models) if source.holds(map(table_name, models)) else None


def read_or_derive_gold(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    models: Collection[str],
    reread: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Read the models from the source if stored there; otherwise derive them without publishing."""
    stored_tables = read_gold_if_exists(spark, source_dir, models)
    return stored_tables or derive_gold(
        *load_silver_inputs(spark, source_dir, settings, models), models, reread
    )


def ensure_mart_published(
    source_dir: str, settings: Settings, models: Collection[str], output: Warehouse
) -> Warehouse:
    """Return the source warehouse if it has the models; otherwise publish them to ``output`` and return it."""
    source = Warehouse(output.spark, source_dir)
    if source.holds(map(table_name, models)):
        return source
    publish_gold(
        *load_silver_inputs(output.spark, source_dir, settings, models), models, output
    )
    return output


def derive_gold(
    silver: Mapping[str, DataFrame],
    batches: Batches,
    models: Iterable[str],
    reread: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Build ``models`` without publishing, staging them if large, listed repeatedly or in ``reread``."""
    return _build(
        silver, batches, Counter([*models, *reread]), published=(), warehouse=None
    )


def publish_gold(
    silver: Mapping[str, DataFrame],
    batches: Batches,
    models: Collection[str],
    warehouse: Warehouse,
) -> dict[str, DataFrame]:
    """Overwrite the tables for ``models`` and return them read back from the warehouse.

    Raises:
        PolicyError: If a model contains a personally identifying field that is not allowed for it.
    """
    return _build(silver, batches, Counter(), models, warehouse)


def publish_mart(
    silver: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish every model from one Silver snapshot.

    Raises:
        SnapshotError: If the Silver rows span multiple batches. Raised before anything is written.
    """
    inputs = {feed: silver[feed] for feed in get_silver_inputs(MART)}
    return publish_gold(inputs, _require_common_batch(inputs), MART, warehouse)


def read_gold(
    warehouse: Warehouse, models: Iterable[str] = MART
) -> dict[str, DataFrame]:
    """Read previously published models from the warehouse."""
    return map_in_parallel(
        warehouse.spark,
        lambda name: warehouse.read(table_name(name)),
        dict.fromkeys(models),
    )


def _require_common_batch(silver: Mapping[str, DataFrame]) -> Batches:
    batch_ranges = summarise(
        stack_tables(silver, "_batch_id"),
        ["table_name"],
        first="min(_batch_id)",
        last="max(_batch_id)",
    )
    batch_ids_by_table = {
        row.table_name: {row.first, row.last} for row in batch_ranges.collect()
    }
    batch_ids = set().union(*batch_ids_by_table.values())
    if len(batch_ids) > 1:
        raise SnapshotError(
            f"The Silver tables hold different batches: {batch_ids_by_table}"
        )
    return dict.fromkeys(silver, next(iter(batch_ids), None))


def _resolve_model_dependencies(models: Iterable[str]) -> dict[str, Collection[str]]:
    """Map the models and their transitive dependencies to their direct Gold inputs."""
    return resolve_dependencies(
        models, lambda name: [table for table in MODELS[name].inputs if table in MODELS]
    )


def _build(
    silver: Mapping[str, DataFrame],
    batches: Batches,
    read_counts: Counter[str],
    published: Collection[str],
    warehouse: Warehouse | None,
) -> dict[str, DataFrame]:
    graph = {
        name: [
            *inputs,
            *(table for table in MODELS[name].rolls_up if table in published),
        ]
        for name, inputs in _resolve_model_dependencies(
            [*read_counts, *published]
        ).items()
    }
    downstream_counts = Counter(
        name for dependencies in graph.values() for name in dependencies
    )

    def build_model(name: str, gold: Mapping[str, DataFrame]) -> DataFrame:
        model = MODELS[name]
        df = model.build(
            **{table: silver[table] for table in model.inputs if table not in gold},
            **gold,
        )
        # Sort before adding metadata, as the narrower rows use far less task memory.
        df = df.sortWithinPartitions(model.lookup_column) if name in published else df
        df = model.with_metadata(df, batches[model.source_feed])
        if name in published:
            check_no_identifying_fields(
                name,
                df.schema,
                OWNERSHIP_COLUMNS if model.audience == "customers" else (),
            )
            return warehouse.publish(table_name(name), df)
        if model.multiplies_rows and downstream_counts[name]:
            return stage(df)
        return stage_if_costly(df, readers=read_counts[name] + downstream_counts[name])

    built_models = run_in_dependency_order(
        next(iter(silver.values())).sparkSession, graph, build_model
    )
    return {name: built_models[name] for name in (*read_counts, *published)}
