import zlib

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.classifier import TrainingConfig, score_texts, train_classifier
from starmart.llm.corpus import read_training_labels
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import create_dataframe, read_raw_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def scores_of(spark, classifier, texts) -> list[float]:
    scored_df = score_texts(
        create_dataframe(spark, DOCUMENTS_SCHEMA, enumerate(texts)), classifier
    )
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


@pytest.fixture(scope="module")
def word_order(spark):
    """Return documents and labels for two classes that differ only in word order."""
    phrases = ["wolf eats sheep", "sheep eats wolf"]
    rows = [
        (n, f"{generate_text(n, 4)} {phrases[n % 2]} {generate_text(n + 1000, 4)}")
        for n in range(400)
    ]
    labels = [(n, n % 2) for n in range(400)]
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows), create_dataframe(
        spark, LABELS_SCHEMA, labels
    )


def test_classifies_held_out_sample_documents_accurately(spark, larger_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_raw_rows(larger_dir, "labels")
    }
    rows = jobs.score_quality(spark, larger_dir).collect()
    assert len(rows) == len(read_raw_rows(larger_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    for label in (0, 1):
        is_correct = [
            predicted == label
            for n, predicted in held_out.items()
            if true_labels.get(n) == label
        ]
        assert np.mean(is_correct) >= 0.95
    training_ids = {
        doc_id for doc_id, _ in read_training_labels(spark, larger_dir).collect()
    }
    assert training_ids == true_labels.keys() - held_out.keys()


def test_shard_averaging_learns_word_order_regardless_of_partitioning(
    spark, word_order
):
    documents_df, labels_df = word_order
    config = TrainingConfig(shard_examples=100)
    classifier = train_classifier(documents_df, labels_df, config)
    negative_score, positive_score = scores_of(
        spark, classifier, ["a wolf eats sheep b", "a sheep eats wolf b"]
    )
    assert negative_score < 0.2 and positive_score > 0.8
    retrained = train_classifier(
        documents_df.union(documents_df).repartition(3), labels_df, config
    )
    assert np.array_equal(retrained.weights, classifier.weights)


def test_max_examples_caps_training_set_and_l1_penalty_makes_weights_sparse(word_order):
    baseline_model = train_classifier(
        *word_order, TrainingConfig(max_examples=150, l1=0)
    )
    sparse_model = train_classifier(*word_order, TrainingConfig(max_examples=150, l1=1))
    assert baseline_model.examples == 150
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(baseline_model.weights) / 10
    )


def test_scores_texts_without_truncation_and_preserves_rows(spark, word_order):
    classifier = train_classifier(*word_order)
    prefix = generate_text(1, 100_000)
    long_texts = [
        f"{prefix} {phrase * 20_000}"
        for phrase in ("wolf eats sheep ", "sheep eats wolf ")
    ]
    *edge_case_scores, negative_score, positive_score = scores_of(
        spark, classifier, [*EDGE_CASE_TEXTS, *long_texts]
    )
    assert negative_score < 0.5 < positive_score and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert edge_case_scores[:3] == pytest.approx(
        [1 / (1 + np.exp(-classifier.weights[0]))] * 3
    )

    rows = [(None, None, "old", 1)] * 2
    scored_df = score_texts(
        create_dataframe(spark, f"{DOCUMENTS_SCHEMA}, score string, label int", rows),
        classifier,
    )
    assert collect_sorted_rows(scored_df) == [(None, None, edge_case_scores[0], 1)] * 2
    assert scores_of(spark, classifier, []) == []


def test_invalid_labels_produce_neutral_model(spark):
    documents_df = create_dataframe(
        spark, f"{DOCUMENTS_SCHEMA}, label int", [(n, "a", 1) for n in (1, 2, 3, None)]
    )
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (3, 7), (4, 1), (None, 1)]
    )
    classifier = train_classifier(documents_df, labels_df)
    assert classifier.examples == 0
    assert scores_of(spark, classifier, ["a"]) == [0.5]
