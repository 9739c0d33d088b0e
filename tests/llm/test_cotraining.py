"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.cotraining import CotrainingConfig, classify_quality, cotrain
from hazeline.llm.logistic import fit_weights, sigmoid
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    """Load the sf0.1 corpus. Toxic words are language-specific, so covering them all takes a few thousand labels."""
    return [
        queries.read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(corpus):
    docs_df, labels_df = corpus
    return cotrain(docs_df, labels_df.filter("doc_id % 3 != 0"))


def test_held_out_predictions_are_accurate_and_calibrated(corpus, model):
    docs_df, labels_df = corpus
    rows = (
        model.score(docs_df)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.15
    assert np.mean([row.kept for row in rows if row.toxic]) <= 0.15
    assert (
        np.mean([(row.p_low_quality - (1 - row.quality)) ** 2 for row in rows]) < 0.03
    )
    assert np.mean([(row.p_toxic - row.toxic) ** 2 for row in rows]) < 0.03


def test_both_views_produce_pseudo_labels(model):
    assert min(model.pseudo_labels.values()) > 0


def test_fitting_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)
    assert fit_weights(features, labels, np.zeros(3)) == pytest.approx(
        [2, -1, 0.5], abs=0.1
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Synthetic low-quality documents have symbols between all their words.
    rows = [
        (index, generate_text(index, 40).replace(" ", "### " if index % 2 else " "))
        for index in range(80)
    ]
    rows += [
        (None, None),
        (None, ""),
        rows[0],
        rows[1],
        (99, generate_text(99, 60_000)),
    ]
    labels = [(index, 1 - index % 2, None) for index in range(60)]
    labels += [(0, 0, None), (2, 1, None), (None, 0, 1), (1234, 0, 1), (70, None, None)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "page", "content"
    )
    actual = collect_and_check_passthrough(
        classify_quality(
            docs_df,
            spark.createDataFrame(labels, LABELS_SCHEMA),
            CotrainingConfig(rounds=1),
        )
    )
    assert len(actual) == len(rows) and {row.p_toxic for row in actual} == {0.5}
    assert all(
        row.kept == (row.doc_id % 2 == 0) for row in actual if row.doc_id in range(80)
    )
    assert len({row.p_low_quality for row in actual if not row.text}) == 1


def test_keeps_all_documents_when_labels_are_empty(spark):
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert [
        row.kept
        for row in classify_quality(
            documents(spark, ["a b", None]), empty_labels_df
        ).collect()
    ] == [True, True]
    assert classify_quality(documents(spark, []), empty_labels_df).collect() == []
