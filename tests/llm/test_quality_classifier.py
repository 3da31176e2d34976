import math
import zlib
from itertools import pairwise

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.quality_classifier import CompressionClassifier

LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def generate_low_quality_text(seed: int, num_words: int = 80) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


TRAINING_DOCS = [
    (100 + n, generate_text(100 + n) if n % 2 else generate_low_quality_text(100 + n))
    for n in range(120)
]
TRAINING_LABELS = [(100 + n, n % 2) for n in range(120)]


@pytest.fixture(scope="module")
def model(spark) -> CompressionClassifier:
    return CompressionClassifier.fit(
        documents(spark, TRAINING_DOCS), table(spark, TRAINING_LABELS, LABELS_SCHEMA)
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    rows = [
        (1, f"{generate_low_quality_text(1, 200)} {generate_text(1, 20_000)}"),
        (2, f"{generate_text(2, 200)} {generate_low_quality_text(2, 20_000)}"),
    ]
    assert [row.doc_id for row in model.accepted(documents(spark, rows)).collect()] == [
        1
    ]


def test_fit_is_unaffected_by_duplicates_invalid_labels_and_partitioning(spark, model):
    docs = with_clashing_columns(
        documents(spark, TRAINING_DOCS * 2 + make_edge_case_rows())
    ).repartition(5)
    labels = table(
        spark,
        [
            *TRAINING_LABELS,
            *TRAINING_LABELS,
            (None, 1),
            (4, None),
            (5, 0),
            (5, 1),
            (999, 1),
        ],
        LABELS_SCHEMA,
    )
    assert CompressionClassifier.fit(docs, labels) == model


def test_scores_all_edge_case_rows(spark, model):
    scored = model.score(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2]


def test_scores_match_direct_zstd_compression(spark, model):
    def compressed_size(text: bytes, dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        num_blocks = math.ceil(len(text) / 512)
        offsets = [block * len(text) // num_blocks for block in range(num_blocks + 1)]
        return sum(
            len(compressor.compress(text[start:end]))
            for start, end in pairwise(offsets)
        )

    for row in model.score(
        documents(
            spark, [*make_edge_case_rows(), (20, generate_low_quality_text(20, 300))]
        )
    ).collect():
        margin, text = 0, (row.text or "").encode()
        if text:
            bytes_saved = compressed_size(text, model.bad_dictionary) - compressed_size(
                text, model.good_dictionary
            )
            margin = (bytes_saved + 64 * model.typical_margin) / (len(text) + 64)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.slope * margin - model.intercept))
        )


@pytest.mark.parametrize("training_bytes, is_trained", [(1000, False), (3000, True)])
def test_fit_caps_training_bytes_and_uses_raw_dictionary_only_if_training_fails(
    spark, monkeypatch, training_bytes, is_trained
):
    training_inputs = []
    original_train = zstandard.train_dictionary

    def train_spy(size, blocks, **kwargs):
        training_inputs.append(b"".join(blocks))
        return original_train(size, blocks, **kwargs)

    monkeypatch.setattr(zstandard, "train_dictionary", train_spy)
    docs = documents(spark, TRAINING_DOCS)
    labels = table(spark, TRAINING_LABELS, LABELS_SCHEMA)
    small_model = CompressionClassifier.fit(docs, labels, training_bytes=training_bytes)
    assert len(training_inputs) == 2 and all(
        0 < len(text) <= training_bytes for text in training_inputs
    )
    assert (
        [small_model.good_dictionary, small_model.bad_dictionary] != training_inputs
    ) == is_trained


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = CompressionClassifier.fit(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score
        for row in untrained_model.score(
            documents(spark, make_edge_case_rows())
        ).collect()
    } == {0.5}
    assert untrained_model.score(documents(spark, [])).isEmpty()


def test_held_out_documents_are_scored_accurately(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    scored = queries.quality_scores(spark, data_dir).join(labels, "doc_id").toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]

    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.04


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    docs = queries.read_corpus_table(spark, data_dir)
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    flipped = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.fit_quality_classifier(
        docs, str(tmp_path)
    ) == queries.fit_quality_classifier(docs, data_dir)
