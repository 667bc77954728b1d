"""Test the quality classifier against a NumPy reference, on held-out labels, and with minimal training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import create_df, prose, add_conflicting_columns
from tests.rows import values
from touchmark.llm.corpus import read_table
from touchmark.llm.quality import (
    FEATURES,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from touchmark.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_scores_match_reference_regularized_discriminant_analysis(spark):
    rng = np.random.default_rng(0)
    is_positive = np.arange(90) % 3 > 0
    points = (
        rng.normal(size=(90, len(FEATURES))) * np.where(is_positive, 1, 1.3)[:, None]
        + 0.2 * is_positive[:, None]
    )
    features_df = create_df(
        spark, enumerate(points.tolist()), "doc_id bigint, features array<double>"
    )
    model = fit_quality_model(
        features_df,
        create_df(spark, enumerate(map(int, is_positive)), LABELS_SCHEMA),
        pooling=0.3,
        shrinkage=0.2,
    )

    points_by_class = [points[~is_positive], points[is_positive]]
    pooled_covariance = sum(
        len(rows) * np.cov(rows.T, bias=True) for rows in points_by_class
    ) / len(points)
    densities = []
    for rows in points_by_class:
        covariance = 0.8 * (
            0.7 * np.cov(rows.T, bias=True) + 0.3 * pooled_covariance
        ) + 0.2 * np.diag(points.var(axis=0))
        centred = points - rows.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            (len(rows) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        score for _, score in values(features_df, "doc_id", model.score("features"))
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_held_out_accuracy_and_recall_meet_thresholds(spark, large_sample):
    scored_df = quality_scores(spark, large_sample).join(
        read_table(spark, large_sample, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toArrow().to_pandas()
    assert held_out_pdf.score.between(0, 1).all()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95
    assert held_out_pdf.predicted[held_out_pdf.quality == 1].mean() >= 0.98


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, sample, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        dict(values(quality_scores(spark, source), "doc_id", "score"))
        for source in (sample, tmp_path)
    )
    assert after == pytest.approx(before)


def test_handles_edge_case_inputs(spark, docs_of):
    training_rows = [
        (n, prose(n, 50 + 40 * n) if n % 2 else "BUY!!! " * (30 + 40 * n))
        for n in range(60)
    ]
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, prose(7, 100_000)),
        (None, prose(8)),
        (103, prose(8)),
        (103, prose(8)),
    ]
    labels = [(n, n % 2) for n in range(60)]
    noisy_labels = [(1, 1), (None, 0), (100, None), (101, 7), (103, 0), (103, 1)]
    docs_df = add_conflicting_columns(
        docs_of(training_rows + edge_case_rows), "score", "features", "quality"
    )
    clean_scores, noisy_scores = (
        values(
            score_quality(docs_df, create_df(spark, rows, LABELS_SCHEMA)),
            "doc_id",
            "score",
        )
        for rows in (labels, labels + noisy_labels)
    )
    scores = dict(noisy_scores)
    assert len(noisy_scores) == 66 and scores == pytest.approx(dict(clean_scores))
    assert [round(scores[n]) for n in range(60)] == [n % 2 for n in range(60)]
    assert (
        scores[100] == scores[101]
        and scores[None] == scores[103] > 0.5
        and 0 <= scores[102] <= 1
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, docs_of, labels, score
):
    docs_df = docs_of([(1, prose(1)), (2, prose(2)), (3, "$$$")])
    assert values(
        score_quality(docs_df, create_df(spark, labels, LABELS_SCHEMA)), "score"
    ) == pytest.approx([score] * 3)
    assert (
        score_quality(docs_of([]), create_df(spark, labels, LABELS_SCHEMA)).collect()
        == []
    )
