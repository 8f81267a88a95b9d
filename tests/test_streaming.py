"""The streams give the same result however their rows arrive, and wherever they are stopped."""

import random
from dataclasses import replace
from posixpath import dirname

import pytest
from pyspark.errors import StreamingQueryException

from ledgersift.sources.streams import drain
from ledgersift.streaming import cards, jobs, rules, totals
from ledgersift.streaming.sinks import UpsertTable
from tests.support.compare import assert_matches_sql, to_row_multiset, session_conf
from tests.support.exports import Export


def drain_and_stop_before_saving_progress(stream, progress_dir, handle):
    def handle_and_stop(rows, number):
        handle(rows, number)
        raise OSError("stopped")

    drain(stream, progress_dir, handle_and_stop)


@pytest.mark.parametrize(
    ("job", "module", "table"),
    [
        (jobs.stream_card_upsert, cards, "cards"),
        (jobs.stream_daily_totals, totals, "card_transactions"),
        (jobs.stream_transaction_rules, rules, "card_transactions"),
    ],
)
def test_shuffled_arrival_with_stops(
    spark, odd_dir, tmp_path, settings, monkeypatch, job, module, table
):
    export = Export.read(odd_dir)
    source = tmp_path / "export"
    rows = export.tables.pop(table)
    random.Random(8).shuffle(rows)
    export.write(source)
    one_by_one = replace(settings, files_per_batch=1)

    def run_with_a_stop():
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patched.setattr(module, "drain", drain_and_stop_before_saving_progress)
            job(spark, str(source), one_by_one)
        return job(spark, str(source), one_by_one)

    export.write_part(source, table, "first", rows[0::3])
    run_with_a_stop()
    export.write_part(source, table, "second", rows[1::3])
    export.write_part(source, table, "third", rows[2::3])
    export.write_part(source, table, "empty", [])
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        run_with_a_stop()
    assert_matches_sql(job(spark, str(source), one_by_one), job.__name__, odd_dir)


@pytest.fixture
def table(warehouse):
    def add_up(rows):
        return rows.groupBy("id").sum("total").toDF("id", "total")

    return UpsertTable(warehouse, "sums", "id BIGINT, total BIGINT", ["id"], add_up)


def test_stream_that_starts_over_finds_nothing_of_its_earlier_life(spark, table):
    for number, total in ((0, 1), (1, 10), (0, 100), (1, 1000)):
        table.merge(spark.range(1).selectExpr("id", f"{total}L AS total"), number)
    assert to_row_multiset(table.read()) == {(0, 1100): 1}


def test_merge_rewrites_only_the_buckets_that_it_touches(spark, table):
    table.merge(spark.range(100).selectExpr("id", "1L AS total"), 0)
    files = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(spark.range(1).selectExpr("id", "5L AS total"), 1)
    assert to_row_multiset(table.read(), ["total"]) == {(1,): 99, (6,): 1}
    replaced = files - set(table.read().inputFiles())
    assert (
        len({dirname(file) for file in replaced})
        == 1
        < len({dirname(file) for file in files})
    )
