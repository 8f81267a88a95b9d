import os
import random
import subprocess
import sys
from collections import Counter

from pyspark import cloudpickle

import corpus_pipeline
from ledgersift.llm import jobs
from ledgersift.llm.license_scan import TemplateIndex
from ledgersift.llm.license_templates import TEMPLATES
from ledgersift.operators.staging import stage
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_simhash import reference_components
from tests.support.compare import to_row_multiset


def run_stages(spark, docs_df, source_dir: str) -> list:
    stage_dfs = []
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(
            stage(transform(spark, stage_dfs[-1] if stage_dfs else docs_df, source_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    stage_dfs = run_stages(
        spark, jobs.read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    filtered, cleaned, deduped, mixed = (
        list(to_row_multiset(df, ["doc_id", "text"]).elements())
        for df in stage_dfs[:-1]
    )

    accepted = jobs.quality_scores(spark, corpus_dir).where("predicted = 1").collect()
    assert sorted(doc_id for doc_id, _ in filtered) == sorted(
        row.doc_id for row in accepted
    )
    assert (
        sorted(cleaned)
        == sorted(
            row[:2] for row in reference_line_dedup(filtered, filtered, jobs.LINE_RULE)
        )
        != sorted(filtered)
    )
    assert stage_dfs[1].where("n_chars != length(text)").isEmpty()
    component_ids = {
        component_id for _, _, component_id in reference_components(cleaned)
    }
    assert (
        sorted(deduped)
        == sorted(row for row in cleaned if row[0] in component_ids)
        != sorted(cleaned)
    )
    copy_counts = dict(
        jobs.plan_production_mix(stage_dfs[2]).select("doc_id", "copies").collect()
    )
    assert Counter(mixed) == Counter({row: copy_counts[row[0]] for row in deduped})
    assert to_row_multiset(
        stage_dfs[4].where("start = 0"), ["doc_id", "copy"]
    ) == Counter(
        (doc_id, copy_index)
        for doc_id, count in copy_counts.items()
        for copy_index in range(count)
    )
    assert to_row_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_row_multiset(
        stage_dfs[4]
    )


def test_each_stage_handles_edge_cases_and_column_name_collisions(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = make_edge_case_rows() + [
        (100 + n, f"Footer\n{generate_random_text(random.Random(n), 30)}", "a")
        for n in range(12)
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    filtered_df, cleaned_df, deduped_df, mixed_df, packed_df = (
        transform(spark, docs_df, str(tmp_path))
        for _, transform in corpus_pipeline.STAGES
    )
    assert (
        filtered_df.dtypes
        == cleaned_df.dtypes
        == deduped_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert filtered_df.count() == sum(bool(text) for _, text, _ in rows)
    assert to_row_multiset(
        cleaned_df.selectExpr("contains(text, 'Footer') AS has_footer", "n_lines")
    ) == {(False, "mine"): 25}
    assert sorted(
        row.doc_id for row in deduped_df.where("doc_id BETWEEN 1 AND 9").collect()
    ) == [1, 4, 5, 6, 7, 8]
    assert to_row_multiset(mixed_df.where("doc_id = 100"), ["source"]) == {("a",): 2}
    assert packed_df.where("start = 0").count() == 25


def test_empty_input_returns_no_sequences(spark, corpus_dir):
    assert run_stages(
        spark, jobs.read_table(spark, corpus_dir, "documents").limit(0), corpus_dir
    )[-1].isEmpty()


def test_task_code_unpickles_without_package_installed(tmp_path):
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'ledgersift' not in sys.modules"
    pickled_task = cloudpickle.dumps(TemplateIndex(TEMPLATES, 0.6).matches)
    env = {**os.environ, "PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        cwd=tmp_path,
        env=env,
        check=True,
    )
