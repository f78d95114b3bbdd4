"""Semi-supervised page quality classification using co-training.

One classifier uses a page's content and another its metadata (Blum and Mitchell, 1998). In each
round, both score all unlabelled pages, and each one's most confident predictions become
pseudo-labels for the other. Each classifier is calibrated on held-out ground-truth labels, and
their log-odds are combined for the final score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, broadcast, col, exp, expr, lit, zip_with

from triplake.llm import corpus
from triplake.llm.ordinal import fit_cumulative_link, sigmoid
from triplake.llm.quality_views import content_view, metadata_view
from triplake.storage.scratch import ScratchDirectory, materialize

_VIEWS = {"content": content_view, "metadata": metadata_view}
_TEACHERS = {"content": "metadata", "metadata": "content"}
_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Hyperparameters for co-training."""

    max_examples: int = 20_000
    """Maximum number of labelled pages to train on. All others are treated as unlabelled."""
    exchanges: int = 3
    """Number of rounds in which the views exchange pseudo-labels."""
    pseudo_share: float = 0.1
    """Pseudo-labels added per view and round, as a fraction of the ground-truth label count."""
    confidence: float = 0.95
    """Minimum predicted probability for a pseudo-label."""
    penalty: float = 0.01
    """The ridge penalty."""


class Classifier(NamedTuple):
    """A linear model that predicts calibrated log-odds of good quality from one view."""

    weights: np.ndarray
    bias: float
    pseudo_labels: int = 0
    """Number of training pages pseudo-labelled by the other view."""

    def log_odds(self, features: Column) -> Column:
        """Compute the log-odds for a column of feature arrays."""
        if not self.weights.size:
            return lit(self.bias)
        weights = expr(f"array({', '.join(f'{weight}D' for weight in self.weights)})")
        terms = zip_with(features, weights, lambda value, weight: value * weight)
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)


@dataclass(frozen=True)
class QualityModel:
    """One classifier per view, and their shared prior log-odds of good quality."""

    classifiers: Mapping[str, Classifier]
    prior: float

    def score(self, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return a ``quality`` from 0 to 1 and a ``kept`` flag for each row of :func:`page_views`.

        ``content_quality`` and ``metadata_quality`` are the scores of the individual views.
        """
        log_odds_df = pages.select("doc_id", *self.log_odds())
        quality = _sigmoid(sum(map(col, _VIEWS)) - self.prior)
        view_scores = (_sigmoid(col(view)).alias(f"{view}_quality") for view in _VIEWS)
        meets_threshold = quality >= threshold
        return log_odds_df.select(
            "doc_id",
            meets_threshold.alias("kept"),
            quality.alias("quality"),
            *view_scores,
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`score` flags as ``kept``, without a shuffle."""
        total_log_odds = sum(
            self.classifiers[name].log_odds(view()) for name, view in _VIEWS.items()
        )
        return docs.filter(_sigmoid(total_log_odds - self.prior) >= threshold)

    def log_odds(self) -> list[Column]:
        """Return one log-odds column per view, aliased to the view's name."""
        return [
            clf.log_odds(col(view)).alias(view)
            for view, clf in self.classifiers.items()
        ]


def page_views(docs: DataFrame) -> DataFrame:
    """Materialize both feature views so that training and scoring read each text only once.

    Null and empty texts are scored normally, and duplicate rows get identical scores.
    """
    views = (view().alias(name) for name, view in _VIEWS.items())
    return materialize(corpus.select_texts(docs, *views).drop("text"))


def co_train(
    pages: DataFrame, labels: DataFrame, config: CoTrainingConfig | None = None
) -> QualityModel:
    """Train on :func:`page_views` and ``labels`` (``doc_id``; ``quality``, 1 or 0).

    Null labels are ignored. If there are no labels, every page gets quality 0.5 and is kept.
    """
    config = config or CoTrainingConfig()
    with ScratchDirectory(pages.sparkSession) as scratch:
        sample_df = corpus.labelled_sample(
            pages, labels, "quality", config.max_examples
        )
        sample_df = scratch.keep(sample_df.distinct())
        labelled = _collect_sorted(sample_df)
        n_positive = int((labelled["label"].to_numpy() > 0).sum())
        prior = float(np.log((n_positive + 1) / (len(labelled) - n_positive + 1)))
        if n_positive in (0, len(labelled)):
            return QualityModel(
                dict.fromkeys(_VIEWS, Classifier(np.zeros(0), prior)), prior
            )

        def fit_model(pseudo_by_view: Mapping[str, pa.Table]) -> QualityModel:
            classifiers = {
                view: _fit(view, labelled, pseudo_by_view[view], config.penalty)
                for view in _VIEWS
            }
            return QualityModel(classifiers, prior)

        model = fit_model(dict.fromkeys(_VIEWS, labelled[:0]))
        for round_number in range(1, config.exchanges + 1):
            scored_df = pages.select(*corpus.DOCUMENT_KEY_COLUMNS, *model.log_odds())
            unlabelled_df = scratch.keep(
                scored_df.join(broadcast(sample_df), "doc_id", "left_anti")
            )
            quota = round_number * config.pseudo_share * len(labelled)
            confident_df = _select_pseudo_labels(
                unlabelled_df, quota, prior, config.confidence
            )
            pseudo_labelled = _collect_sorted(
                pages.join(
                    broadcast(confident_df), list(corpus.DOCUMENT_KEY_COLUMNS)
                ).distinct()
            )
            model = fit_model(
                {
                    view: pseudo_labelled.filter(pc.field("teacher") == teacher)
                    for view, teacher in _TEACHERS.items()
                }
            )
        return model


def _select_pseudo_labels(
    scored_df: DataFrame, quota: float, prior: float, min_confidence: float
) -> DataFrame:
    """Select each view's most confident predictions, with per-class limits set by the prior.

    Pseudo-labels are reselected every round so that early mistakes can be corrected.
    """
    selected_dfs = []
    for view in _VIEWS:
        for label, sign in ((1, 1), (0, -1)):
            margin = sign * col(view)
            selected_dfs.append(
                scored_df.filter(_sigmoid(margin) >= min_confidence)
                .orderBy(margin.desc(), *corpus.DOCUMENT_KEY_COLUMNS)
                .limit(int(np.ceil(quota * sigmoid(sign * prior))))
                .select(
                    *corpus.DOCUMENT_KEY_COLUMNS,
                    lit(view).alias("teacher"),
                    lit(label).alias("label"),
                )
            )
    return reduce(DataFrame.union, selected_dfs)


def _fit(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, penalty: float
) -> Classifier:
    """Fit logistic regression on one view, Platt-scaled on out-of-fold scores of labelled pages."""
    examples = pa.concat_tables(
        [table.select([view, "label"]) for table in (labelled, pseudo_labelled)],
        promote_options="default",
    )
    features = (
        pc.list_flatten(examples[view])
        .to_numpy()
        .astype(float)
        .reshape(len(examples), -1)
    )
    feature_means = features.mean(axis=0)
    targets = examples["label"].to_numpy() > 0
    features -= feature_means
    # Duplicate texts share a fold, and pseudo-labels are never held out.
    folds = np.concatenate(
        [labelled["text_hash"].to_numpy() % _FOLDS, np.full(len(pseudo_labelled), -1)]
    )

    fold_models = []
    oof_scores = np.zeros(len(examples))
    for held_out in (folds == fold for fold in range(_FOLDS)):
        fold_models.append(
            fit_cumulative_link(features[~held_out], targets[~held_out], 2, penalty)
        )
        oof_scores[held_out] = (
            features[held_out] @ fold_models[-1].weights - fold_models[-1].thresholds
        )
    weights, (threshold,) = (
        np.mean(params, axis=0) for params in zip(*fold_models, strict=True)
    )
    mean_score = oof_scores[folds >= 0].mean()
    (slope,), (shift,) = fit_cumulative_link(
        oof_scores[folds >= 0, None] - mean_score, targets[folds >= 0], 2, penalty=1.0
    )
    bias = -slope * (feature_means @ weights + threshold + mean_score) - shift
    return Classifier(slope * weights, float(bias), len(pseudo_labelled))


def _collect_sorted(examples: DataFrame) -> pa.Table:
    return examples.toArrow().sort_by(
        [(name, "ascending") for name in corpus.DOCUMENT_KEY_COLUMNS]
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
