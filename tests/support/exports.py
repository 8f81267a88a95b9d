"""In-memory exports, stored as plain Python rows that tests can modify and write back to Parquet."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgersift.sources.raw import EXPORT_TABLE_BY_FEED

TABLES = (*dict.fromkeys(EXPORT_TABLE_BY_FEED.values()), "landing_files")


@dataclass
class Export:
    schemas: dict[str, pa.Schema]
    tables: dict[str, list[dict]]

    @classmethod
    def read(cls, export_dir: str) -> "Export":
        tables = {
            name: pq.read_table(f"{export_dir}/{name}.parquet") for name in TABLES
        }
        return cls(
            {name: table.schema for name, table in tables.items()},
            {name: table.to_pylist() for name, table in tables.items()},
        )

    def rows(self, feed: str) -> list[dict]:
        return [
            row
            for row in self.tables[EXPORT_TABLE_BY_FEED[feed]]
            if row.get("feed", feed) == feed
        ]

    def current(self, feed: str) -> list[dict]:
        latest_batch_id = max(row["batch_id"] for row in self.rows(feed))
        return [row for row in self.rows(feed) if row["batch_id"] == latest_batch_id]

    def add(self, feed: str, *rows: dict) -> None:
        self.tables[EXPORT_TABLE_BY_FEED[feed]].extend(rows)

    def remove(self, feed: str, rows: list[dict]) -> None:
        table = EXPORT_TABLE_BY_FEED[feed]
        removed_object_ids = set(map(id, rows))
        self.tables[table] = [
            row for row in self.tables[table] if id(row) not in removed_object_ids
        ]

    def write(self, export_dir: Path) -> str:
        for name, rows in self.tables.items():
            self.write_part(export_dir, name, "all", rows)
        return str(export_dir)

    def write_part(
        self, export_dir: Path, table: str, part_name: str, rows: list[dict]
    ) -> None:
        """Write one Parquet part file to a table's directory."""
        table_dir = export_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, self.schemas[table]),
            table_dir / f"{part_name}.parquet",
        )
