"""Remove lines duplicated across many documents, using an index that supports upserts and deletes.

An exact counts table tracks each line's document frequency. Lines are sharded, and a cuckoo filter
per shard holds the currently frequent ones: a line is added when its count reaches the threshold and
removed when deletions bring it below. Cleaning probes the filters first, so only likely frequent
lines are shuffled for the join with the counts table. Indexing does not modify the texts, so deleting
documents and cleaning again restores exactly the lines that are no longer frequent.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.arrays import mark_run_starts, split_batches_by_size, concat_ranges
from ledgersift.llm.corpus import ROW_KEY, text_hash, select_texts, join_decisions
from ledgersift.llm.cuckoo import CuckooFilter
from ledgersift.operators.frames import empty_table, summarise, union_all
from ledgersift.operators.joins import lookup
from ledgersift.operators.staging import stage
from ledgersift.sources.warehouse import Warehouse

# Maximum total size of broadcast filters. Lines in shards beyond this limit go straight to the counts table.
FILTER_BYTES = 64 << 20

# Lines are keyed by a 128-bit hash. The high half selects the shard and the low half is the filter key.
_LINE_KEY = ["high", "low"]
_TABLE_SCHEMAS = {
    "members": "doc_id long, high long, low long",
    "counts": "high long, low long, documents long",
    "filters": "shard long, slots binary",
}
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class LineRule:
    """Settings for dropping lines of at least ``min_length`` characters found in at least ``min_documents`` documents.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Each shard's filter is
    maintained by a single task, so configure one shard per few million frequent lines.
    """

    min_documents: int = 10
    min_length: int = 1
    shards: int = 256


@dataclass(frozen=True)
class LineIndex:
    """Immutable line frequency index over a set of documents. Updates return a new index and leave this one usable.

    Attributes:
        members: Distinct line keys per ``doc_id``, so deletes don't need the original text.
        counts: The number of ``documents`` containing each line.
        filters: The cuckoo filter of each ``shard`` that has frequent lines.
    """

    rule: LineRule
    members: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, rule: LineRule = LineRule()) -> "LineIndex":
        """Create an empty index, which removes no lines."""
        return cls(
            rule,
            **{
                name: empty_table(spark, schema)
                for name, schema in _TABLE_SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index from a directory written by :meth:`save`."""
        warehouse = Warehouse(spark, path)
        rule = LineRule(**warehouse.read("rule").first().asDict())
        return cls(
            rule,
            **{
                name: warehouse.read(name, schema)
                for name, schema in _TABLE_SCHEMAS.items()
            },
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. The rule is written last so a partial write cannot be loaded."""
        rule_df = self.counts.sparkSession.createDataFrame(
            [asdict(self.rule)]
        ).coalesce(1)
        for name, df in {
            **{name: getattr(self, name) for name in _TABLE_SCHEMAS},
            "rule": rule_df,
        }.items():
            df.write.parquet(f"{path}/{name}")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by id. Existing versions are replaced, so retries are idempotent.

        Rows that share an id count as one document, and rows with a null id are ignored.
        """
        min_length = self.rule.min_length

        def extract_line_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                lines.select(["doc_id", *_LINE_KEY])
                for lines in _hash_lines(batches, min_length)
            )

        new_members_df = stage(
            select_texts(docs)
            .mapInArrow(extract_line_keys, _TABLE_SCHEMAS["members"])
            .distinct()
        )
        return self._exchange(docs, new_members_df)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete documents from the index by ``doc_id``. Unknown ids are ignored."""
        return self._exchange(docs, self.members.limit(0))

    def clean(self, docs: DataFrame, max_filter_bytes: int = FILTER_BYTES) -> DataFrame:
        """Remove frequent lines from ``docs``, adding ``n_lines`` (the original count) and ``n_dropped``.

        Texts of any length are split on line feeds. A null or empty text counts as one empty line
        and is returned as an empty string, as is a text whose lines are all removed. Each input row
        with an id produces one output row, including duplicates. Other columns pass through, but
        existing ``n_lines`` and ``n_dropped`` columns are overwritten.
        """
        frequent_df = self.counts.where(
            F.col("documents") >= self.rule.min_documents
        ).select(*_LINE_KEY)
        confirmed_df = lookup(
            stage(self._suspect_lines(docs, max_filter_bytes)),
            frequent_df,
            _LINE_KEY,
            "semi",
        )
        joined_df = join_decisions(
            docs,
            summarise(confirmed_df, ROW_KEY, dropped="collect_set(line_no)"),
            "left",
        )
        split_df = joined_df.selectExpr(
            "row", "dropped", r"split(coalesce(row.text, ''), '\n') AS lines"
        )
        retained_sql = "transform(array_except(sequence(0L, size(lines) - 1), dropped), no -> lines[CAST(no AS INT)])"
        cleaned_row = (
            F.col("row")
            .withField(
                "text",
                F.expr(rf"concat_ws('\n', IF(dropped IS NULL, lines, {retained_sql}))"),
            )
            .withField("n_lines", F.size("lines").cast("long"))
            .withField(
                "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
            )
        )
        return split_df.select(cleaned_row.alias("row")).select("row.*")

    def _exchange(self, deletes_df: DataFrame, inserts_df: DataFrame) -> "LineIndex":
        """Return a new index with the documents in ``deletes_df`` removed and the members in ``inserts_df`` added."""
        deletes_df = stage(deletes_df.selectExpr("CAST(doc_id AS BIGINT) AS doc_id"))
        counts_and_deltas_df = union_all(
            [
                self.counts.selectExpr(*_LINE_KEY, "documents AS before", "documents"),
                self.members.join(deletes_df, "doc_id", "semi").selectExpr(
                    *_LINE_KEY, "0L AS before", "-1L AS documents"
                ),
                inserts_df.selectExpr(*_LINE_KEY, "0L AS before", "1L AS documents"),
            ]
        )
        totals_df = stage(
            summarise(
                counts_and_deltas_df,
                _LINE_KEY,
                before="sum(before)",
                documents="sum(documents)",
            )
        )
        frequent_df = totals_df.select(
            F.pmod("high", F.lit(self.rule.shards)).alias("shard"),
            "low",
            (F.col("before") >= self.rule.min_documents).alias("was"),
            (F.col("documents") >= self.rule.min_documents).alias("now"),
        ).where("was OR now")
        by_shard = frequent_df.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return LineIndex(
            self.rule,
            members=self.members.join(deletes_df, "doc_id", "anti").unionByName(
                inserts_df
            ),
            counts=totals_df.where("documents > 0").drop("before"),
            filters=stage(
                by_shard.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
            ),
        )

    def _suspect_lines(self, docs: DataFrame, max_filter_bytes: int) -> DataFrame:
        """Return candidate lines not ruled out by the cuckoo filters, with their row keys and ``line_no``."""
        rule = self.rule
        largest_filter_bytes = self.filters.agg(F.max(F.length("slots"))).first()[0]
        num_broadcast_shards = (
            max_filter_bytes // largest_filter_bytes
            if largest_filter_bytes
            else rule.shards
        )
        rows = self.filters.where(F.col("shard") < num_broadcast_shards).collect()
        broadcast_filters = docs.sparkSession.sparkContext.broadcast(
            {shard: bytes(slots) for shard, slots in rows}
        )

        def probe_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = {
                shard: CuckooFilter.from_bytes(slots)
                for shard, slots in broadcast_filters.value.items()
            }
            for lines in _hash_lines(batches, rule.min_length):
                shards = lines["high"].to_numpy() % rule.shards
                keys = lines["low"].to_numpy()
                is_candidate = shards >= num_broadcast_shards
                order = np.argsort(shards)
                for line_indices in np.split(
                    order, np.flatnonzero(mark_run_starts(shards[order]))
                )[1:]:
                    if shards[line_indices[0]] in filters:
                        is_candidate[line_indices] = filters[
                            shards[line_indices[0]]
                        ].contains(keys[line_indices])
                yield lines.filter(is_candidate)

        schema = "doc_id long, text_hash long, line_no long, high long, low long"
        return select_texts(docs, text_hash()).mapInArrow(probe_filters, schema)


def drop_frequent_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Index the documents and remove frequent lines (see :meth:`LineIndex.clean`). Empty input returns no rows."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).clean(docs)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Explode texts into line numbers and hash keys, skipping lines shorter than ``min_length``."""
    for batch in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
        doc_lines = [text.lower().split(b"\n") for text in batch["text"].to_pylist()]
        normalized_lines = [line.strip() for lines in doc_lines for line in lines]
        counts = np.array([len(lines) for lines in doc_lines])
        high, low = (
            np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, normalized_lines)), "<i8"
            )
            .reshape(-1, 2)
            .T
        )
        lines = batch.drop_columns("text").take(
            np.repeat(np.arange(len(doc_lines)), counts)
        )
        for name, column in {
            "line_no": concat_ranges(np.zeros_like(counts), counts),
            "high": high,
            "low": low,
        }.items():
            lines = lines.append_column(name, pa.array(column))
        yield lines.filter(
            [
                len(line.decode(errors="replace")) >= min_length
                for line in normalized_lines
            ]
        )


def _update_filter(frequent_lines: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's cuckoo filter incrementally, rebuilding it from the exact counts if it overflows."""
    frequent_lines = frequent_lines.sort_by("low")
    keys, was_frequent, is_frequent = (
        frequent_lines[name].to_numpy() for name in ("low", "was", "now")
    )
    if not is_frequent.any():
        return pa.table(
            {"shard": pa.array([], pa.int64()), "slots": pa.array([], pa.binary())}
        )
    cuckoo = (
        CuckooFilter.from_bytes(stored["slots"][0].as_py())
        if len(stored)
        else CuckooFilter.holding(keys[:0])
    )
    cuckoo.remove(keys[was_frequent & ~is_frequent])
    if not cuckoo.add(keys[is_frequent & ~was_frequent]):
        cuckoo = CuckooFilter.holding(keys[is_frequent])
    return pa.table(
        {"shard": frequent_lines["shard"][:1], "slots": [cuckoo.slots.tobytes()]}
    )
