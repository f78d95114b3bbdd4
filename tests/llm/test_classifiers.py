"""Test the toxicity and quality classifiers against held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32

from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from triplake.llm import jobs
from triplake.llm.ordinal import fit_cumulative_link
from triplake.llm.quality import CoTrainingConfig, co_train, page_views
from triplake.llm.toxicity import fit_severity
from triplake.sources.dataset import read_table
from triplake.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def split(spark, large_data):
    """Return the documents and a 2:1 train/test label split that keeps duplicate texts together."""
    docs, labels = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    bucketed_labels = labels.join(
        docs.select("doc_id", (crc32("text") % 3).alias("side")), "doc_id"
    )
    return docs, bucketed_labels.filter("side > 0"), bucketed_labels.filter("side = 0")


def recall_per_class(predictions, labels):
    """Return the recall of the negative and positive classes, in that order."""
    joined_df = predictions.toDF("doc_id", "said").join(
        labels.toDF("doc_id", "label"), "doc_id"
    )
    recall_expr = avg((col("said") == (col("label") == 1)).cast("int"))
    return [
        recall
        for _, recall in sorted(joined_df.groupBy("label").agg(recall_expr).collect())
    ]


def test_ordinal_fit_recovers_known_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 3]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    model = fit_cumulative_link(features, grades, 4, penalty=0.01)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_toxicity_recall_on_held_out_documents(split):
    docs, train_labels, test_labels = split
    scored_df = fit_severity(docs, train_labels, "toxic", split_top_grade=2).score(docs)
    clean_recall, toxic_recall = recall_per_class(
        scored_df.select("doc_id", "toxic"), test_labels.select("doc_id", "toxic")
    )
    assert clean_recall > 0.99 and toxic_recall > 0.9


def test_severity_model_learns_four_ordered_grades(spark):
    # Synthetic insults: higher-grade texts contain more of them.
    insults = ["zonk", "blarg", "quux"]
    texts = [
        " ".join([random_text(40, seed=n), *insults[: n % 4] * 2]) for n in range(400)
    ]
    labels = create_literal_df(
        spark, [(n, n % 4) for n in range(300)], "doc_id long, grade int"
    )
    model = fit_severity(make_documents(spark, texts), labels, max_examples=240)
    assert (
        len(model.link.thresholds) == 3 and (np.diff(model.link.thresholds) > 0).all()
    )
    for row in (
        model.score(make_documents(spark, texts)).filter("doc_id >= 300").collect()
    ):
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.3)


def test_quality_recall_on_held_out_documents(split):
    docs, train_labels, test_labels = split
    pages = page_views(docs)
    model = co_train(pages, train_labels)
    scored_df = model.score(pages)
    bad_recall, good_recall = recall_per_class(
        scored_df.select("doc_id", "kept"), test_labels.select("doc_id", "quality")
    )
    assert bad_recall > 0.95 and good_recall > 0.99
    assert model.keep_good(docs).count() == scored_df.filter("kept").count()


def test_content_view_learns_unlabeled_spam_type_from_metadata_view(spark):
    rng = random.Random(1)

    def make_page(doc_id):
        words = random_text(rng.randrange(40, 80), seed=doc_id).split()
        spam_type = doc_id % 2 + (doc_id % 4 == 3 and doc_id > 99)
        text = " ".join(
            [words, [word.upper() for word in words], words[:1] * len(words)][spam_type]
        )
        return (
            doc_id,
            text,
            "en",
            "spam" if spam_type and doc_id < 900 else "news",
            len(text),
        )

    pages = page_views(
        create_literal_df(spark, map(make_page, range(1000)), DOCUMENT_SCHEMA)
    )
    labels = create_literal_df(
        spark, [(n, 1 - n % 2) for n in range(100)], "doc_id long, quality int"
    )
    unlabeled_spam_df = pages.filter("doc_id >= 900 AND doc_id % 4 = 3")

    def compute_mean_content_quality(exchanges):
        model = co_train(
            pages, labels, CoTrainingConfig(exchanges=exchanges, pseudo_share=2)
        )
        return model.score(unlabeled_spam_df).agg(avg("content_quality")).first()[0]

    assert (
        compute_mean_content_quality(exchanges=0)
        > 0.5
        > compute_mean_content_quality(exchanges=2)
    )


@pytest.mark.parametrize("job", [jobs.toxicity_grades, jobs.quality_scores])
def test_jobs_score_every_document(spark, small_data, job):
    scored_df = job(spark, small_data).dropna()
    assert scored_df.count() == read_table(spark, small_data, "documents").count()


@pytest.mark.parametrize(
    "given", [[], [(1, 0), (2, None), (None, 1), (5, 1), (5, 0), (6, 1)]]
)
def test_handles_edge_case_rows_and_labels(spark, given):
    docs = make_edge_case_documents(spark)
    labels = create_literal_df(spark, given, "doc_id long, quality int")
    severity_scores = fit_severity(docs, labels, "quality", split_top_grade=2).score(
        docs
    )
    severity_scores = severity_scores.drop("doc_id").dropna().collect()
    pages = page_views(docs)
    model = co_train(pages, labels)
    quality_scores = model.score(pages).drop("doc_id").dropna().collect()
    assert len(severity_scores) == len(quality_scores) == 10
    assert model.keep_good(docs).columns == docs.columns
    if not given:
        assert {row.expected_severity for row in severity_scores} == {0}
        assert {(row.quality, row.kept) for row in quality_scores} == {(0.5, True)}


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    labels = create_literal_df(spark, [(1, 1)], "doc_id long, quality int")
    assert fit_severity(docs, labels, "quality").score(docs).isEmpty()
    assert co_train(page_views(docs), labels).keep_good(docs).isEmpty()
