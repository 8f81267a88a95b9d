"""Score text quality by comparing compressed sizes under dictionaries trained on good and bad text.

One zstandard dictionary is trained per class. Each text is compressed with both in chunks of about
1 KB, because back-references within a long text would otherwise outweigh the dictionary. The size
difference per input byte is mapped to a probability by logistic regression (Platt scaling). Text length
and overall compression ratio are also features, since both limit how large the difference can be.
The calibration is fitted on out-of-fold features, so no example is compressed with a dictionary trained on it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.corpus import select_texts
from ledgersift.operators.frames import summarise, union_all
from ledgersift.operators.staging import staged

# Maximum training sample size per label, in documents and in bytes.
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 16 << 20
DICTIONARY_BYTES = 128 << 10

_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_SMOOTHING_BYTES = 32
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CompressionClassifier:
    """Text quality classifier consisting of (bad, good) compression dictionaries and calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "CompressionClassifier":
        """Train on the full texts of a bounded sample of ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Documents are sampled by id hash and reweighted to match the overall class distribution. Null
        labels, ids with conflicting labels and empty texts are ignored. If either class has no examples,
        scores are roughly constant: low if there are only bad examples, and high otherwise.
        """
        mean_labels_df = summarise(
            labels.where("quality IN (0, 1)"), ["doc_id"], quality="avg(quality)"
        )
        with staged(
            mean_labels_df.where("quality IN (0, 1)").join(
                docs.select("doc_id"), "doc_id", "semi"
            )
        ) as valid_labels_df:
            label_counts = dict(valid_labels_df.groupBy("quality").count().collect())
            sampled_ids_df = union_all(
                _sample_ids(
                    valid_labels_df, label, sample_documents, label_counts.get(label, 0)
                )
                for label in (0, 1)
            )
            examples_df = select_texts(
                docs.select("doc_id", "text").join(
                    F.broadcast(sampled_ids_df), "doc_id"
                ),
                "quality",
                "turn",
            )
            with staged(
                examples_df.where(F.length("text").between(1, sample_bytes // 16))
            ) as examples_df:
                bad_texts, good_texts = (
                    _collect_sample_texts(
                        examples_df.where(F.col("quality") == label), sample_bytes
                    )
                    for label in (0, 1)
                )
        good_prior = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
        return cls.from_examples(
            bad_texts + good_texts,
            np.repeat([False, True], [len(bad_texts), len(good_texts)]),
            good_prior,
        )

    @classmethod
    def from_examples(
        cls, texts: Sequence[bytes], is_good: np.ndarray, good_prior: float
    ) -> "CompressionClassifier":
        """Train on non-empty texts. ``good_prior`` is the fraction of good documents in the corpus."""
        if is_good.all() or not is_good.any():
            return cls((b"", b""), (3.0 if is_good.all() else -3.0, 0.0, 0.0, 0.0))
        folds = np.arange(len(texts)) % _NUM_FOLDS
        features = np.zeros((len(texts), 4))
        for fold in range(_NUM_FOLDS):
            held_out = folds == fold
            dictionaries = _build_dictionaries(
                list(compress(texts, ~held_out)), is_good[~held_out]
            )
            features[held_out] = _extract_features(
                list(compress(texts, held_out)), _build_compressors(dictionaries)
            )
        sample_weights = np.where(
            is_good,
            good_prior / is_good.mean(),
            (1 - good_prior) / (1 - is_good.mean()),
        )
        return cls(
            _build_dictionaries(texts, is_good),
            tuple(_fit_logistic(features, is_good, sample_weights).tolist()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability (0 to 1) that a document is good, based only on its text.

        Null and empty texts score 0, and long texts are not truncated. All rows are preserved
        regardless of id. An existing ``score`` column is overwritten; other columns are unchanged.
        """
        dictionaries = self.dictionaries
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _build_compressors(dictionaries)
            for batch in batches:
                texts = batch.fill_null(b"").to_pylist()
                scores = _sigmoid(_extract_features(texts, compressors) @ weights)
                yield pa.array(scores * [len(text) > 0 for text in texts], pa.float64())

        return docs.withColumn("score", predict_proba(F.col("text").cast("binary")))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, leaving their columns unchanged."""
        scored_df = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored_df.where(F.col("score") >= threshold).select("row.*")


def _sample_ids(
    labels: DataFrame, label: int, sample_size: int, label_count: int
) -> DataFrame:
    """Sample the ``sample_size`` ids of a label with the lowest hash-based sampling key (``turn``).

    A pre-filter limits the sort to about twice the sample size.
    """
    keyed_df = labels.where(F.col("quality") == label).withColumn(
        "turn", F.xxhash64("doc_id") / 2.0**64 + 0.5
    )
    return (
        keyed_df.where(F.col("turn") * label_count <= 2 * sample_size + 50)
        .orderBy("turn")
        .limit(sample_size)
    )


def _collect_sample_texts(examples_df: DataFrame, max_bytes: int) -> list[bytes]:
    """Collect one text per sampling key (``turn``), in key order, up to ``max_bytes`` in total.

    Lengths are collected first so that only texts within the limit are sent to the driver.
    """
    lengths = sorted(
        summarise(examples_df, ["turn"], length="max(length(text))").collect()
    )
    cumulative_bytes = accumulate(length for _, length in lengths)
    cutoff_key = max(
        (
            key
            for (key, _), total in zip(lengths, cumulative_bytes)
            if total <= max_bytes
        ),
        default=-1,
    )
    texts_df = summarise(
        examples_df.where(F.col("turn") <= cutoff_key), ["turn"], text="max(text)"
    )
    return [bytes(text) for _, text in sorted(texts_df.collect())]


def _split_into_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _build_dictionaries(
    texts: Sequence[bytes], is_good: np.ndarray
) -> tuple[bytes, bytes]:
    """Train the (bad, good) dictionaries with the same target size to avoid bias towards either class."""
    bad_chunks, good_chunks = (
        [chunk for text in compress(texts, mask) for chunk in _split_into_chunks(text)]
        for mask in (~is_good, is_good)
    )
    dict_size = min(
        DICTIONARY_BYTES,
        *(sum(map(len, chunks)) // 2 for chunks in (bad_chunks, good_chunks))
    )
    try:
        return tuple(
            zstandard.train_dictionary(
                dict_size, chunks, k=64, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()
            for chunks in (bad_chunks, good_chunks)
        )
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using the raw text as the dictionary.
        return tuple(
            b"".join(chunks)[-2 * dict_size :] if dict_size else b""
            for chunks in (bad_chunks, good_chunks)
        )


def _build_compressors(dictionaries: Sequence[bytes]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]


def _extract_features(
    texts: Sequence[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return one row of similarly scaled features per text.

    The columns are intercept, compressed size difference per byte, log compression ratio and
    inverse square root of length.
    """
    smoothed_lengths = np.array([len(text) for text in texts]) + _SMOOTHING_BYTES
    bad_sizes, good_sizes = (
        np.array(
            [
                sum(
                    len(compressor.compress(chunk))
                    for chunk in _split_into_chunks(text)
                )
                for text in texts
            ]
        )
        for compressor in compressors
    )
    ratio = np.maximum(bad_sizes + good_sizes, 1) / (2 * smoothed_lengths)
    return np.column_stack(
        [
            np.ones(len(texts)),
            30 * (bad_sizes - good_sizes) / smoothed_lengths,
            2 * np.log(ratio),
            8 / smoothed_lengths**0.5,
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    features: np.ndarray, is_good: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method, capping the step size to avoid overshooting."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - is_good))
            + _L2_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
