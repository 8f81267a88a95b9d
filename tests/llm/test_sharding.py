import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpora import (
    create_documents_df,
    get_eligible_rows,
    make_edge_case_rows,
    read_document_rows,
)
from tests.support.compare import LARGE_DATA_CONF, session_conf


def get_shard_sizes(assignments: list, num_shards: int) -> list[int]:
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(assignments)
    return [len(slots) for slots in slots_by_shard]


def compute_moved_fraction(before: list, after: list) -> float:
    new_shard_by_id = {row.doc_id: row.shard for row in after}
    return sum(row.shard != new_shard_by_id[row.doc_id] for row in before) / len(before)


def test_overflow_keys_are_assigned_to_next_shards_clockwise():
    ring = Ring(shards=3, virtual_nodes=4)
    first, second, third = dict.fromkeys(ring.owners[11:] + ring.owners)
    assert ring.fill({11: 10}, [4, 4, 4]) == [
        (11, 1, 4, first, 0),
        (11, 5, 8, second, 0),
        (11, 9, 10, third, 0),
    ]


def test_shards_are_balanced_and_adding_shards_or_documents_reassigns_few_rows(spark):
    ids_df = spark.range(20_003).toDF("doc_id")
    baseline, resharded = (
        assign_shards(ids_df, num_shards).collect() for num_shards in (8, 9)
    )
    assert set(get_shard_sizes(baseline, 8)) == {2500, 2501} and set(
        get_shard_sizes(resharded, 9)
    ) == {2222, 2223}
    assert compute_moved_fraction(baseline, resharded) < 1 / 9 + 0.06
    assert (
        compute_moved_fraction(
            baseline, assign_shards(spark.range(22_000).toDF("doc_id"), 8).collect()
        )
        < 0.03
    )
    with session_conf(spark, LARGE_DATA_CONF):
        assert sorted(assign_shards(ids_df.repartition(3), 8).collect()) == sorted(
            baseline
        )


def test_slack_caps_shard_size_on_skewed_ring(spark):
    assignments = assign_shards(
        spark.range(4000).toDF("doc_id"), 8, slack=0.25, virtual_nodes=1
    ).collect()
    assert max(get_shard_sizes(assignments, 8)) == 625


def test_edge_cases_and_skewed_id_round_trip_through_parquet(spark, tmp_path):
    rows = make_edge_case_rows() + [(77, "again", None)] * 40
    sharded_df = assign_shards(create_documents_df(spark, rows, clashing=True), 4)
    assert set(get_shard_sizes(sharded_df.collect(), 4)) == {13, 14}
    write_shards(sharded_df, str(tmp_path / "shards"))
    partition_dirs = tmp_path.glob("shards/shard=*")
    shard_tables = [
        pq.read_table(sorted(partition_dir.glob("*.parquet")), partitioning=None)
        for partition_dir in partition_dirs
    ]
    assert all(
        table["slot"].to_pylist() == list(range(len(table))) for table in shard_tables
    )
    actual = Counter(
        (row["doc_id"], row["text"], row["rank"])
        for table in shard_tables
        for row in table.to_pylist()
    )
    assert actual == Counter(
        (doc_id, text, "mine") for doc_id, text, _ in rows if doc_id is not None
    )


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_documents_df(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="nodes"):
        assign_shards(create_documents_df(spark, []), 0)


def test_job_returns_shard_and_metadata_for_every_document(spark, corpus_dir):
    assignments = jobs.shard_assignment(spark, corpus_dir).collect()
    assert (
        max(get_shard_sizes(assignments, 8)) - min(get_shard_sizes(assignments, 8)) <= 1
    )
    assert {
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in assignments
    } == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in get_eligible_rows(read_document_rows(corpus_dir))
    }
