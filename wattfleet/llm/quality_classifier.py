"""Compression-based quality classifier: score a text by which class's zstandard dictionary compresses it better.

The *margin* of a text is the number of bytes that the good dictionary saves over the bad one, per byte of text.
Platt scaling, fitted on examples held out from dictionary training, converts the margin to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    octet_length,
    when,
    xxhash64,
)

from wattfleet.llm.columns import pack_row, unpack_row, sanitize_text
from wattfleet.workspace import materialize

GOOD, BAD = 1, 0

# A dictionary only helps until the compressor builds up its own history. Compressing in independent blocks lets every
# part of a long text contribute to the score.
_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3

# Smooth each margin with this many bytes at the typical margin, so a one-byte difference cannot flip a very short text.
_PRIOR_BYTES = 64

# Every Nth example is held out from dictionary training and used for calibration.
_CALIBRATION_PERIOD = 3


@dataclass(frozen=True)
class CompressionClassifier:
    good_dictionary: bytes
    bad_dictionary: bytes
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        training_bytes: int = 8 << 20,
        dictionary_bytes: int = 110 << 10,
    ) -> CompressionClassifier:
        """Train on the ``docs`` whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

        The sample is the first ``sample_rows`` of those IDs in hash order. Each dictionary is trained on at most
        ``training_bytes`` of whole texts from the sample; nothing larger is collected to the driver.

        Null IDs, null labels and IDs with conflicting labels are ignored. Duplicate IDs resolve to the
        lexicographically greatest text. If a class has too little text for the zstandard trainer, its raw text is
        used as the dictionary. With no examples, all scores are 0.5.
        """
        sample_df = materialize(_sample_labeled_docs(docs, labels, sample_rows))
        metadata_df = sample_df.select(
            "doc_id", "draw", "quality", octet_length("text").alias("size")
        )
        train_ids, calibration_ids = _split_train_calibration(
            metadata_df.toArrow().to_pandas(), training_bytes
        )

        examples = sorted(
            _filter_by_ids(sample_df, train_ids).toArrow().to_pylist(),
            key=itemgetter("draw", "doc_id"),
        )
        good_texts, bad_texts = (
            [row["text"].encode() for row in examples if row["quality"] == label]
            for label in (GOOD, BAD)
        )
        model = cls(
            _train_dictionary(good_texts, dictionary_bytes),
            _train_dictionary(bad_texts, dictionary_bytes),
        )
        return model._calibrated(_filter_by_ids(sample_df, calibration_ids))

    def saved_bytes(self, text: Column | str) -> Column:
        """Return the bytes saved by compressing ``text`` with the good dictionary instead of the bad one."""
        dictionaries = self.good_dictionary, self.bad_dictionary

        @arrow_udf("long")
        def saved_bytes_udf(texts: pa.Array) -> pa.Array:
            good_compressor, bad_compressor = map(_build_compressor, dictionaries)
            return pa.array(
                (
                    _compute_bytes_saved(text.as_py(), good_compressor, bad_compressor)
                    for text in texts.cast(pa.binary())
                ),
                pa.int64(),
            )

        return saved_bytes_udf(sanitize_text(text))

    def probability(self, text: Column | str) -> Column:
        """Return the probability that ``text`` as a whole is good. Null or empty text is scored with a margin of 0."""
        size = octet_length(sanitize_text(text))
        margin = when(size > 0, self._margin(self.saved_bytes(text), size)).otherwise(
            0.0
        )
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the ``probability`` of each row's ``text``. No other column is read.

        Texts are never truncated. Duplicate rows are preserved and get the same score, and empty input returns no rows.
        """
        return unpack_row(pack_row(docs, score=self.probability("text")), "score")

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, preserving duplicates."""
        return docs.where(self.probability("text") >= min_score)

    def _calibrated(self, calibration_df: DataFrame) -> CompressionClassifier:
        rows = calibration_df.select(
            self.saved_bytes("text"), octet_length("text"), "quality"
        ).collect()
        bytes_saved, size, quality = np.reshape(sorted(rows), (-1, 3)).T
        model = replace(
            self,
            typical_margin=(
                float(np.median(bytes_saved / np.maximum(size, 1))) if rows else 0.0
            ),
        )
        slope, intercept = _fit_logistic(model._margin(bytes_saved, size), quality)
        return replace(model, slope=slope, intercept=intercept)

    def _margin[Numbers: (Column, np.ndarray)](
        self, bytes_saved: Numbers, size: Numbers
    ) -> Numbers:
        return (bytes_saved + _PRIOR_BYTES * self.typical_margin) / (
            size + _PRIOR_BYTES
        )


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    valid_labels_df = labels.select("doc_id", "quality").where(
        col("quality").isin(GOOD, BAD)
    )
    consistent_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(GOOD, BAD))
    )
    matched_df = consistent_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_df = (
        matched_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(sample_rows)
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return texts_df.groupBy("doc_id", "draw", "quality").agg(
        F.max(sanitize_text("text")).alias("text")
    )


def _split_train_calibration(
    metadata: pd.DataFrame, training_bytes: int
) -> tuple[pd.Series, pd.Series]:
    """Split the sampled IDs into a dictionary training set and a calibration set."""
    metadata = metadata.sort_values(["draw", "doc_id"])
    is_calibration = (
        metadata.groupby("quality").cumcount() + 1
    ) % _CALIBRATION_PERIOD == 0
    candidates = metadata[~is_calibration & (metadata["size"] <= training_bytes)]
    return (
        candidates["doc_id"][
            candidates.groupby("quality")["size"].cumsum() <= training_bytes
        ],
        metadata["doc_id"][is_calibration],
    )


def _filter_by_ids(sample_df: DataFrame, ids: pd.Series) -> DataFrame:
    ids_df = sample_df.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())})
    )
    return sample_df.join(broadcast(ids_df), "doc_id")


def _blocks(text: bytes) -> list[bytes]:
    """Split ``text`` into evenly sized blocks of at most ``_BLOCK_BYTES``."""
    n_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[i * len(text) // n_blocks : (i + 1) * len(text) // n_blocks]
        for i in range(n_blocks)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        # Use short segments so the dictionary captures the class's vocabulary instead of a few long passages.
        return zstandard.train_dictionary(
            size,
            blocks,
            k=16,
            d=6,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
            dict_id=1,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data=compression_dict, write_dict_id=False
    )


def _compute_bytes_saved(
    text: bytes,
    good_compressor: zstandard.ZstdCompressor,
    bad_compressor: zstandard.ZstdCompressor,
) -> int:
    return sum(
        len(bad_compressor.compress(block)) - len(good_compressor.compress(block))
        for block in _blocks(text)
    )


def _fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Smoothed targets keep the slope finite for separable classes."""
    n_good = np.count_nonzero(labels == GOOD)
    targets = np.where(
        labels == GOOD, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets))
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])
