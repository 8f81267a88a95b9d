import random
import shutil
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgersift.llm import jobs
from ledgersift.llm.quality import CompressionClassifier
from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support.compare import to_row_multiset

# Synthetic vocabularies for low-quality (0) and high-quality (1) text.
WORDS_BY_QUALITY = (
    "BUY!! NOW!! CHEAP$$$ CLICK### WIN%%% FREE***".split(),
    "the river runs past an old mill and a barn".split(),
)


def generate_text(rng: random.Random, quality: int) -> str:
    return " ".join(rng.choices(WORDS_BY_QUALITY[quality], k=rng.randint(20, 200)))


def create_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    scores_pdf = jobs.quality_scores(spark, str(data_dir / "sf0.1")).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pandas()
    )
    positive_rates = held_out_pdf.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.05
    assert np.square(held_out_pdf.score - held_out_pdf.quality).mean() < 0.02


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, corpus_dir, tmp_path
):
    labels_pdf = pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas()
    labels_pdf.loc[
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels_pdf.doc_id],
        "quality",
    ] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    shutil.copyfile(f"{corpus_dir}/documents.parquet", tmp_path / "all.parquet")
    pq.write_table(
        pq.read_table(tmp_path / "all.parquet", columns=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert to_row_multiset(
        jobs.quality_scores(spark, str(tmp_path))
    ) == to_row_multiset(jobs.quality_scores(spark, corpus_dir))


def test_classifier_handles_edge_cases_invalid_labels_and_spam_with_clean_prefix(spark):
    rng = random.Random(1)
    examples = [(100 + n, generate_text(rng, n % 2)) for n in range(80)]
    spam_with_clean_prefix = generate_text(rng, 1) + " ".join(
        generate_text(rng, 0) for _ in range(500)
    )
    rows = [
        *make_edge_case_rows(),
        *examples,
        examples[1],
        (20, spam_with_clean_prefix),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples] + [
        (1, 1),
        (4, None),
        (None, 1),
        (6, 0),
        (6, 1),
        (999, 0),
    ]
    classifier = CompressionClassifier.fit(docs_df, create_labels_df(spark, labels))
    scores = classifier.score(docs_df).select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] == 0 and dict(scores)[20] < 0.3
    filtered_df = classifier.keep_good(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert to_row_multiset(
        filtered_df.where("doc_id BETWEEN 100 AND 200"), ["doc_id", "score"]
    ) == {(doc_id, "mine"): 1 + (doc_id == 101) for doc_id in range(101, 180, 2)}


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    rng, calls = random.Random(2), []
    monkeypatch.setattr(
        CompressionClassifier, "from_examples", lambda *args: calls.append(args)
    )
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, n % 4 > 0)[:100]) for n in range(400)]
    )
    labels_df = create_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(400)])
    CompressionClassifier.fit(docs_df, labels_df, sample_documents=10)
    CompressionClassifier.fit(docs_df, labels_df, sample_bytes=2000)
    (count_limited_sample, _, positive_prior), (byte_limited_sample, _, _) = calls
    assert (len(count_limited_sample), positive_prior) == (20, 0.75) and 3800 < sum(
        map(len, byte_limited_sample)
    ) <= 4000


@pytest.mark.parametrize(("labels", "kept"), [([], 2), ([(1, 1)], 2), ([(1, 0)], 0)])
def test_prediction_is_constant_when_a_class_has_no_examples(spark, labels, kept):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b c")])
    assert (
        CompressionClassifier.fit(docs_df, create_labels_df(spark, labels))
        .keep_good(docs_df, 0.7)
        .count()
        == kept
    )


def test_weights_are_finite_with_one_short_example_per_class():
    assert np.isfinite(
        CompressionClassifier.from_examples(
            [b"a", b"b"], np.array([False, True]), 0.5
        ).weights
    ).all()


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        CompressionClassifier.fit(docs_df, create_labels_df(spark, [(1, 1)]))
        .score(docs_df)
        .isEmpty()
    )
