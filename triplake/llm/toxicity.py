"""Toxicity severity scoring with cumulative-link ordinal regression on sparse word features.

A single weight vector scores each text, and ordered thresholds divide the score into grades
(McCullagh, 1980). The cumulative grade probabilities therefore never cross, and together they
give an expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    lit,
    log,
    when,
)

from triplake.llm import corpus
from triplake.llm.ordinal import (
    CumulativeLink,
    SparseMatrix,
    fit_cumulative_link,
    sigmoid,
)
from triplake.llm.words import (
    TokenizedTexts,
    hash_kgrams,
    hash_values,
    to_list_array,
    map_texts,
)
from triplake.sources.literals import create_literal_df
from triplake.storage.scratch import ScratchDirectory

# Each word also emits its stems (prefixes of these byte lengths), so unseen inflections match.
_STEM_BYTES = (4, 5)
# Minimum G statistic for a feature to be selected (p = 0.001).
_MIN_G_STATISTIC = 10.83
# A feature must also be this many times as frequent in toxic texts, which excludes common words.
_MIN_LIFT = 3
# Shingle size in words. Texts with the same minimum shingle hash are treated as near duplicates.
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model. ``features`` holds sorted feature hashes and ``grades`` the known grades."""

    features: np.ndarray
    link: CumulativeLink
    grades: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row, without a shuffle.

        Returns ``doc_id``, ``toxic_probability`` (the probability of a grade above 0), ``toxic``
        (whether that exceeds 0.5), ``expected_severity`` and the median ``grade``. A text with no
        words gets the same probabilities as one that matches no features.
        """

        def score_batch(batch: pa.RecordBatch) -> list:
            scores = (
                _build_feature_matrix(TokenizedTexts.of(batch["text"]), self.features)
                @ self.link.weights
            )
            exceedance_probs = sigmoid(scores[:, None] - self.link.thresholds)
            grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
            toxic_probs = grade_probs @ (self.grades > 0)
            median_grades = self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(
                np.int32
            )
            return [
                batch["doc_id"],
                toxic_probs > 0.5,
                toxic_probs,
                grade_probs @ self.grades,
                median_grades,
            ]

        schema = (
            "doc_id long, toxic boolean, toxic_probability double, expected_severity double, "
            "grade int"
        )
        return map_texts(
            docs.select(corpus.doc_id(), corpus.text()), score_batch, schema
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "grade",
    split_top_grade: int = 1,
    max_examples: int = 30_000,
    max_features: int = 2_000,
    penalty: float = 0.03,
) -> SeverityModel:
    """Fit a severity model on the documents in ``labels`` (``doc_id`` and a grade, 0 if non-toxic).

    Uses at most ``max_examples`` labelled documents and at most ``max_features`` words and stems,
    choosing those most strongly associated with toxicity. Exact duplicates count once, with their
    highest grade. Most near duplicates also count once; otherwise every word of a frequently copied
    insult would appear toxic. Null labels are ignored. With no labels, every text gets grade 0.

    Binary labels have no severity ordering to learn. ``split_top_grade`` splits the highest grade
    into that many equal-sized grades by toxic word density.
    """
    sample = corpus.labelled_sample(
        corpus.select_texts(docs), labels, grade_column, max_examples
    )
    deduplicated = sample.groupBy("text_hash").agg(
        first("text").alias("text"), F.max("label").alias("label")
    )
    with ScratchDirectory(docs.sparkSession) as scratch:
        feature_counts = scratch.keep(_count_example_features(deduplicated))
        representatives = feature_counts.groupBy("sketch", "label").agg(
            F.min("text_hash").alias("text_hash")
        )
        examples = feature_counts.join(
            broadcast(representatives), "text_hash", "left_semi"
        )
        features = _select_features(examples, max_features)
        matrix, grades = _build_training_set(examples, features)

    def fit_model(grades: np.ndarray) -> SeverityModel:
        levels = np.union1d(grades, [0])
        link = fit_cumulative_link(
            matrix, np.searchsorted(levels, grades), len(levels), penalty
        )
        return SeverityModel(features, link, levels)

    model = fit_model(grades)
    if split_top_grade > 1 and grades.any():
        is_top_grade = grades == grades.max()
        density = matrix @ (model.link.weights > 0)
        bin_edges = np.quantile(
            density[is_top_grade], np.arange(1, split_top_grade) / split_top_grade
        )
        model = fit_model(grades + is_top_grade * np.searchsorted(bin_edges, density))
    return model


def _feature_hashes(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash each distinct word and each of its stems."""
    hashes = [hash_values(words.vocabulary)]
    for stem_length in _STEM_BYTES:
        stems = pc.binary_slice(words.vocabulary, 0, stem_length).dictionary_encode()
        hashes.append(
            hash_values(stems.dictionary)[stems.indices.to_numpy()]
            + np.uint64(stem_length)
        )
    return [hash_array.view(np.int64) for hash_array in hashes]


def _count_features(
    words: TokenizedTexts, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero feature counts in COO format: text index, index in ``features``, count."""
    text_indices, flat_indices = words.owners(), []
    for hashes in _feature_hashes(words):
        matches = np.flatnonzero(np.isin(hashes, features)[words.codes])
        columns = np.searchsorted(features, hashes)[words.codes[matches]]
        flat_indices.append(text_indices[matches] * len(features) + columns)
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return *np.divmod(unique_indices, max(len(features), 1)), counts


def _density(counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return counts per 100 words, adding 100 to each length so a single word cannot dominate."""
    return 100 * counts / (word_counts + 100)


def _build_feature_matrix(words: TokenizedTexts, features: np.ndarray) -> SparseMatrix:
    rows, columns, counts = _count_features(words, features)
    word_counts = words.counts()
    return SparseMatrix(
        rows,
        columns,
        _density(counts, word_counts[rows]),
        (len(word_counts), len(features)),
    )


def _count_example_features(examples: DataFrame) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(batch["text"])
        features = np.unique(np.concatenate(_feature_hashes(words)))
        rows, columns, counts = _count_features(words, features)
        feature_counts = pa.StructArray.from_arrays(
            [features[columns], counts], ["feature", "count"]
        )
        counts_by_text = to_list_array(
            np.searchsorted(rows, np.arange(batch.num_rows + 1)), feature_counts
        )
        sketches = list(
            map(_min_shingle_hash, np.split(words.hashes(), words.bounds[1:-1]))
        )
        return [
            batch["text_hash"],
            batch["label"],
            sketches,
            words.counts(),
            counts_by_text,
        ]

    schema = (
        "text_hash long, label int, sketch long, size long, "
        "found array<struct<feature: long, count: long>>"
    )
    return map_texts(examples, featurize_batch, schema)


def _min_shingle_hash(hashes: np.ndarray) -> int:
    shingle_size = min(len(hashes), _SHINGLE_WORDS)
    return hash_kgrams(hashes, shingle_size).view(np.int64).min() if shingle_size else 0


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features overrepresented in toxic texts, using a likelihood-ratio test (G-test)."""
    count_aggs = [count("*").alias("texts"), count_if(col("label") > 0).alias("toxic")]
    total_texts, total_toxic = map(lit, examples.agg(*count_aggs).first())

    def log_likelihood(successes: Column, trials: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )
        return sum(terms)

    loglik_present = log_likelihood(col("toxic"), col("texts"))
    loglik_absent = log_likelihood(
        total_toxic - col("toxic"), total_texts - col("texts")
    )
    top_features = (
        examples.select("label", explode("found.feature").alias("feature"))
        .groupBy("feature")
        .agg(*count_aggs)
        .filter(
            col("toxic") * (total_texts - total_toxic)
            >= _MIN_LIFT * expr("texts - toxic") * total_toxic
        )
        .withColumn(
            "evidence",
            2
            * (
                loglik_present
                + loglik_absent
                - log_likelihood(total_toxic, total_texts)
            ),
        )
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _build_training_set(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the examples' feature matrix and grades, in a deterministic row order."""
    example_table = (
        examples.select("text_hash", "size", "label").toArrow().sort_by("text_hash")
    )
    text_hashes, word_counts, grades = (
        column.to_numpy() for column in example_table.columns
    )
    feature_lookup = create_literal_df(
        examples.sparkSession, enumerate(features), "column int, feature long"
    )
    feature_counts = examples.select("text_hash", inline("found")).join(
        broadcast(feature_lookup), "feature"
    )
    entries = feature_counts.selectExpr("text_hash", "column", "int(count)").toArrow()
    entries = entries.sort_by([("text_hash", "ascending"), ("column", "ascending")])
    rows = np.searchsorted(text_hashes, entries["text_hash"].to_numpy())
    values = _density(entries["count"].to_numpy(), word_counts[rows])
    return (
        SparseMatrix(
            rows,
            entries["column"].to_numpy(),
            values,
            (len(word_counts), len(features)),
        ),
        grades,
    )
