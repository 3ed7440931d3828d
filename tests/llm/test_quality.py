import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    read_docs,
)
from watchstats.llm import datasets, queries
from watchstats.llm.quality import fit_quality_model, filter_by_quality, score_quality


def junk(seed: int) -> str:
    """Generate synthetic spam text."""
    return random_text(seed, 80).upper().replace(" ", "!!! ")


TRAINING_DOCS = [(i, random_text(i, 80) if i % 2 else junk(i)) for i in range(60)]


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((i, i % 2) for i in range(60)),
        (9001, 1),
        (9002, 0),
        (9004, None),
        (None, 1),
        (1, 1),
    ]
    return fit_quality_model(
        make_docs_df(spark, TRAINING_DOCS + edge_case_docs()),
        make_labels_df(spark, labels),
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = dict(read_docs(data_dir, "labels"))
    rows = queries.quality_scores(spark, str(data_dir)).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_results = [
        (row.score, row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    scores, y_pred, y_true = np.array(held_out_results).T
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.1
    assert (
        abs(scores.mean() - y_true.mean()) < 0.02
        and ((scores - y_true) ** 2).mean() < 0.02
    )


def test_held_out_labels_are_excluded_from_training(spark, data_root):
    buckets_df = datasets.read_training_labels(spark, str(data_root / "sf0.01")).select(
        F.expr("crc32(string(doc_id)) % 5")
    )
    assert {bucket for (bucket,) in buckets_df.collect()} == {1, 2, 3, 4}


def test_score_depends_only_on_full_text(spark, model):
    docs = [
        (1, random_text(100, 80)),
        (2, random_text(100, 80)),
        (3, " ".join([random_text(100, 400), *map(junk, range(100, 200))])),
    ]
    scored_df = score_quality(make_docs_df(spark, docs + edge_case_docs()), model)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scores[1] == scores[2] > 0.9 and scores[9005] > 0.5 and scores[3] < 0.3
    assert scores[9001] == scores[9002] == 0
    assert_extra_columns_preserved(scored_df)


def test_filter_drops_low_quality_documents(spark, model):
    docs_df = make_docs_df(
        spark,
        [
            (1, random_text(100, 80)),
            (1, random_text(100, 80)),
            (2, junk(100)),
            (3, None),
            (4, ""),
        ],
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1]


@pytest.mark.parametrize("bound", [{"max_rows": 8}, {"max_bytes": 8 * 400 + 399}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = make_docs_df(spark, [(i, f"{i:04}" * 100) for i in range(50)])
    positive_only_model = fit_quality_model(
        docs_df, make_labels_df(spark, [(i, 1) for i in range(50)]), **bound
    )
    assert score_quality(docs_df, positive_only_model).first().score == pytest.approx(
        (8 + 1) / (8 + 2)
    )


def test_fits_with_only_two_examples(spark):
    docs_df = make_docs_df(spark, TRAINING_DOCS[:2])
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, [(0, 0), (1, 1)]))
        ).count()
        == 2
    )


def test_empty_input(spark):
    untrained_model = fit_quality_model(
        make_docs_df(spark, []), make_labels_df(spark, [])
    )
    assert score_quality(make_docs_df(spark, []), untrained_model).collect() == []
    assert (
        score_quality(make_docs_df(spark, [(1, "text")]), untrained_model).first().score
        == 0.5
    )
