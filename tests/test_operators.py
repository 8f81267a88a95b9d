"""Tests for generic operators against brute-force results and on skewed data (a third of rows share one key)."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgersift.operators.asof import as_of_join
from ledgersift.operators.components import connected_components, group_by_shared_values
from ledgersift.operators.joins import LookupJoin, enrich, join_many_to_many, lookup
from ledgersift.operators.ranking import (
    top_n_per_group,
    max_row_per_key,
    add_row_number,
)
from ledgersift.operators.similarity import find_similar_pairs
from ledgersift.operators.staging import is_small, stage, staged
from ledgersift.sources import filesystem
from tests.support.compare import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    get_executed_plan,
    to_row_multiset,
    session_conf,
)

ROWS = 30_000


@pytest.fixture
def as_if_large(spark):
    with session_conf(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "32"}):
        yield


def create_skewed_df(spark, hot_key):
    return spark.range(ROWS, numPartitions=32).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    df = create_skewed_df(spark, 7)
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "-id AS value")
    assert_rows_equal(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL", "999999"])
def test_lookup_mitigates_skew_from_matched_null_or_orphan_key(
    spark, as_if_large, hot_key
):
    df = create_skewed_df(spark, hot_key)
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_fraction(lookup(df, lookup_df, ["key"])) < 0.1


def test_lookup_avoids_sort_unless_table_exceeds_hash_join_limit(
    spark, as_if_large, monkeypatch
):
    df = create_skewed_df(spark, 7)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    assert "Sort" not in get_executed_plan(lookup(df, lookup_df, ["key"]))
    monkeypatch.setattr("ledgersift.operators.joins.MAX_HASHED_BYTES", 100)
    assert "SortMergeJoin" in get_executed_plan(lookup(df, lookup_df, ["key"]))


def test_null_safe_lookup_matches_skewed_null_keys(spark, as_if_large):
    lookup_df = spark.createDataFrame(
        [(None, "nothing"), (1, "one")], "key BIGINT, value STRING"
    )
    joined = enrich(
        create_skewed_df(spark, "NULL"),
        [LookupJoin(lookup_df, ["key"], "inner", nulls_match=True)],
    )
    assert to_row_multiset(joined, ["value"]) == {("nothing",): ROWS // 3, ("one",): 20}


def test_lookup_broadcasts_only_within_size_threshold(spark):
    df = stage(create_skewed_df(spark, 7))
    lookup_df = stage(spark.range(5000).selectExpr("id AS key", "string(id) AS value"))
    assert "BroadcastHashJoin" in get_executed_plan(lookup(df, lookup_df, ["key"]))
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert not is_small(lookup_df)
        assert "Broadcast" not in get_executed_plan(lookup(df, lookup_df, ["key"]))


def test_many_to_many_join_mitigates_skew_on_both_sides(spark, as_if_large):
    left = create_skewed_df(spark, 7)
    right = create_skewed_df(spark, 8).withColumnRenamed("id", "other_id")
    joined = join_many_to_many(left, right, ["key"])
    checksum = ["count(*)", "sum(id * other_id)"]
    assert (
        joined.selectExpr(*checksum).first()
        == left.join(right, "key").selectExpr(*checksum).first()
    )
    assert max_partition_fraction(joined) < 0.1


def test_many_to_many_join_uses_hash_join_only_for_unskewed_build_side(
    spark, as_if_large
):
    events = create_skewed_df(spark, 7)
    links = spark.range(2000).selectExpr("id AS link", "id % 1000 AS key")
    joined = join_many_to_many(events, links, ["key"])
    assert_rows_equal(joined, events.join(links, "key"))
    assert "Sort" not in get_executed_plan(joined)
    assert "SortMergeJoin" in get_executed_plan(
        join_many_to_many(links, events, ["key"])
    )


def test_lookup_does_not_broadcast_large_highly_compressed_table(spark):
    compressible = stage(
        spark.range(2000).selectExpr("id AS key", "repeat('x', 30000) AS value")
    )
    lookup_df = compressible.join(stage(spark.range(2000).toDF("key")), "key")
    joined = lookup(stage(create_skewed_df(spark, 7)), lookup_df, ["key"]).selectExpr(
        "sum(length(value))"
    )
    assert is_small(lookup_df) and "SortMergeJoin" in get_executed_plan(joined)


def test_many_to_many_join_distributes_high_fan_out_key_from_small_inputs(spark):
    left, right = (
        stage(spark.range(600, numPartitions=1).selectExpr(f"id AS {name}", "1 AS key"))
        for name in "ab"
    )
    joined = join_many_to_many(left, right, ["key"])
    assert joined.distinct().count() == joined.count() == 600 * 600
    assert max_partition_fraction(joined) < 0.2


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as df:
        files = df.inputFiles()
        assert df.count() == 3
    assert files and not any(filesystem.exists(spark, file) for file in files)


def test_max_row_per_key_ranks_null_lowest_and_breaks_ties_by_content(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("a", 1, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "key STRING, version INT, value STRING")
    deduplicated = max_row_per_key(df, ["key"], ["version"], count_as="copies")
    assert set(to_row_multiset(deduplicated)) == {
        ("a", 1, "y", 4),
        (None, None, None, 1),
    }


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top = top_n_per_group(create_skewed_df(spark, 7), ["key"], ["id DESC"], 2, "place")
    assert "row_number(), 2, Partial" in get_executed_plan(top)
    assert set(to_row_multiset(top.where("key = 7"))) == {(29997, 7, 1), (29994, 7, 2)}


def test_add_row_number_splits_skewed_group_across_partitions(spark, as_if_large):
    df = create_skewed_df(spark, "NULL")
    numbered = add_row_number(df, ["key"], ["id"], "place")
    assert_rows_equal(
        numbered,
        df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id) AS place"),
    )
    assert max_partition_fraction(numbered.where("place > 0")) < 0.15


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    start = datetime(1969, 12, 28, tzinfo=UTC)

    def generate_event():
        return rng.choice(["hot", "hot", "a", "b", None]), start + timedelta(
            hours=3 * rng.randrange(80)
        )

    versions = [
        (key, time, rng.choice([None, "x", "y"]))
        for key, time in {generate_event() for _ in range(25)}
    ]
    events = [generate_event() for _ in range(500)] + [
        ("hot", None),
        ("unknown", start),
    ]
    expected = []
    for key, time in events:
        candidates = [
            version
            for version in versions
            if key and time and version[0] == key and version[1] <= time
        ]
        expected.append(
            (
                key,
                time,
                *max(candidates, key=lambda version: version[1], default=(None,) * 3)[
                    1:
                ],
            )
        )
    joined = as_of_join(
        spark.createDataFrame(events, "key STRING, at TIMESTAMP"),
        spark.createDataFrame(
            [*versions, ("hot", None, "z")], "key STRING, since TIMESTAMP, value STRING"
        ),
        "key",
        "at",
        "since",
    )
    assert_rows_equal(
        joined,
        spark.createDataFrame(
            expected, "key STRING, at TIMESTAMP, since TIMESTAMP, value STRING"
        ),
    )


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize("chunk_size", [3, 10_000])
def test_connected_components_handles_long_chains_and_hubs_at_any_chunk_size(
    spark, chunk_size
):
    rng = random.Random(4)
    nodes = [f"{'nÉ😀'[i % 3]}{i}" for i in range(900)]
    rng.shuffle(nodes)
    chain = list(zip(nodes[:300], nodes[1:301]))
    hub = [(nodes[301], node) for node in nodes[302:600]]
    random_edges = [tuple(rng.choices(nodes[600:], k=2)) for _ in range(150)]
    edges = [(max(edge), min(edge)) for edge in chain + hub + random_edges + chain[:5]]
    edges_df = spark.createDataFrame(edges, "node STRING, parent STRING")
    with session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(chunk_size)}
    ):
        assert to_row_multiset(
            connected_components(edges_df, chunk_size)
        ) == reference_components(edges)


def test_group_by_shared_values_ignores_nulls(spark):
    rows = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("d", None),
        ("e", None),
        ("f", "z"),
        ("f", "z"),
    ]
    groups = group_by_shared_values(
        spark.createDataFrame(rows, "id STRING, value STRING"), "id", ["value"]
    )
    assert set(to_row_multiset(groups)) == {("b", "a"), ("c", "a")}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        diagonal, row[0] = row[0], i
        for j, target_char in enumerate(target, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (source_char != target_char)
            )
    return row[-1]


def test_find_similar_pairs_matches_brute_force_in_sparse_and_dense_blocks(spark):
    rng = random.Random(5)

    def apply_random_edits(text, num_edits):
        for _ in range(num_edits):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"abcé😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    blocks = {}
    for length in (1, 2, 5, 9, 14, 60):
        base_text = "".join(rng.choices("abcdé😀", k=length))
        blocks[f"sparse {length}"] = {
            apply_random_edits(base_text, rng.randrange(3)) for _ in range(30)
        }
    for length in (12, 33, 40):
        base_text = "".join(rng.choices("abcdé😀", k=length))
        blocks[f"crowded {length}"] = {
            base_text[:-7] + apply_random_edits(base_text[-7:], 2) for _ in range(110)
        }
        blocks[f"crowded {length}"] |= {
            apply_random_edits(base_text, 1) for _ in range(20)
        }
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    all_pairs = (
        (block, left, right, edit_distance(left, right))
        for block, texts in blocks.items()
        for left, right in combinations(sorted(texts), 2)
    )
    actual = find_similar_pairs(
        spark.createDataFrame(rows, "kind STRING, name STRING"),
        ["kind"],
        "name",
        crowd=12,
    )
    assert to_row_multiset(actual) == Counter(
        pair for pair in all_pairs if pair[3] <= 2
    )


def test_find_similar_pairs_handles_long_common_prefix(spark):
    names = [f"{'a long name that everybody shares ' * 2}{i:03d}" for i in range(300)]
    all_pairs = (
        ("all", left, right, edit_distance(left[-4:], right[-4:]))
        for left, right in combinations(names, 2)
    )
    df = spark.createDataFrame(
        [("all", name) for name in names], "kind STRING, name STRING"
    )
    assert to_row_multiset(
        find_similar_pairs(df, ["kind"], "name", crowd=40)
    ) == Counter(pair for pair in all_pairs if pair[3] <= 2)
