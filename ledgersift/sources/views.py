"""Persist view definitions across jobs without a metastore.

The SQL is stored in the warehouse under ``views/`` and run by any session that attaches the warehouse.
Views reference tables by path, so they copy no data and reflect later refreshes.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from ledgersift.concurrency import map_in_parallel
from ledgersift.sources.warehouse import Warehouse


class ViewDefinition(NamedTuple):
    """The SQL ``statement`` that creates the view ``name`` over the model or feed ``source_name``.

    ``kind`` is ``metric``, ``consumer`` or ``masked``. If ``role`` is set, the view is attached only for that role.
    """

    kind: str
    source_name: str
    name: str
    statement: str
    role: str | None = None


_TABLE = "views"
_SCHEMA = ", ".join(f"{field} STRING" for field in ViewDefinition._fields)


def deploy_views(warehouse: Warehouse, definitions: Iterable[ViewDefinition]) -> None:
    """Create the views in this session and persist their definitions, overwriting matching kind/role partitions."""
    definitions = list(definitions)
    _create_views(warehouse.spark, definitions)
    df = warehouse.spark.createDataFrame(
        pa.table(list(zip(*definitions)), names=ViewDefinition._fields), _SCHEMA
    )
    warehouse.write_partitions(_TABLE, df.coalesce(1), ["kind", "role"])


def attach_views(
    spark: SparkSession, warehouse_dir: str, roles: Collection[str] = ()
) -> list[ViewDefinition]:
    """Register a warehouse's unrestricted views and those for ``roles`` in the session, and return their definitions.

    This runs the stored SQL, so attach only a warehouse whose writers you trust.
    """
    stored_views = Warehouse(spark, warehouse_dir).read(_TABLE, _SCHEMA).collect()
    allowed_views = [
        ViewDefinition(**row.asDict())
        for row in stored_views
        if row.role is None or row.role in roles
    ]
    _create_views(spark, allowed_views)
    return allowed_views


def _create_views(spark: SparkSession, views: Iterable[ViewDefinition]) -> None:
    map_in_parallel(spark, spark.sql, (view.statement for view in views))
