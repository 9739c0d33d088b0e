"""A document quality classifier learned by co-training (Blum and Mitchell, 1998).

Each defect type has one classifier on a document's content and one on its page metadata. In every round both
score all unlabelled documents, and each one's most confident predictions become pseudo-labels for the other. The
calibrated log odds of the two views are then combined into one probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, lit, pmod, when, xxhash64

from hazeline.llm.batches import map_batches, with_computed_columns
from hazeline.llm.frames import checkpoint_and_clean_shuffle, as_text
from hazeline.llm.logistic import Classifier, fit_weights, log_odds, sigmoid
from hazeline.llm.views import (
    VIEWS,
    extract_content_features,
    extract_metadata_features,
)
from hazeline.operators.lookup import skew_safe_join
from hazeline.operators.ranking import first_n_per_key
from hazeline.sources.folders import ScratchSpace, scratch_space

# Defects that make a document unfit for training, as SQL predicates on the labels table.
DEFECT_CONDITIONS = {"low_quality": "int(quality) = 0", "toxic": "int(toxic) = 1"}

_TEXT_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class CotrainingConfig:
    """``max_labelled`` caps the labelled sample, of which every ``holdout``-th document is held out for calibration.

    Each round adds at most ``per_round`` pseudo-labels per defect, view and predicted class, each with a calibrated
    probability of at least ``confidence``. ``attributes`` are the columns that belong to the metadata view.
    """

    max_labelled: int = 10_000
    holdout: int = 5
    rounds: int = 2
    per_round: int = 250
    confidence: float = 0.97
    attributes: Sequence[str] = ("source", "lang")


@dataclass(frozen=True)
class DefectModel:
    """A calibrated classifier per view, and the weights and bias that combine them."""

    views: Mapping[str, Classifier]
    blend: np.ndarray

    def view_logits(self, features: Mapping[str, pa.Array]) -> np.ndarray:
        return np.column_stack(
            [self.views[view].logits(features[view]) for view in VIEWS]
        )

    def probability(self, features: Mapping[str, pa.Array]) -> np.ndarray:
        return sigmoid(
            (self.view_logits(features) * self.blend[:-1]).sum(axis=1) + self.blend[-1]
        )


@dataclass(frozen=True)
class QualityModel:
    """One model per defect. ``pseudo_labels`` counts the pseudo-labels that each view produced for the other."""

    faults: Mapping[str, DefectModel]
    attributes: Sequence[str]
    pseudo_labels: Mapping[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_low_quality``, ``p_toxic``, and ``kept``, which is true if neither is above ``threshold``.

        Each row is scored on its full text, regardless of its id or labels, so duplicate rows get the same scores.
        Null text is treated as empty and a null attribute as a distinct value. Requires no shuffle.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            views = _compute_views(batch)
            probabilities = {
                f"p_{defect}": model.probability(views)
                for defect, model in self.faults.items()
            }
            return {
                **probabilities,
                "kept": np.max(list(probabilities.values()), axis=0) <= threshold,
            }

        schema = (
            "".join(f"p_{defect} double, " for defect in self.faults) + "kept boolean"
        )
        return with_computed_columns(
            docs, _view_inputs(self.attributes), score_batch, schema, _TEXT_BATCH_BYTES
        )


def cotrain(
    docs: DataFrame, labels: DataFrame, config: CotrainingConfig = CotrainingConfig()
) -> QualityModel:
    """Train a quality model on ``docs``, given ``labels`` (``doc_id, quality, toxic``) for a subset of them.

    Spark computes the views and scores all unlabelled documents; only the bounded sample and the selected
    pseudo-labels are collected to the driver for fitting. Null or conflicting labels are treated as missing,
    and duplicate documents count once. A defect without labels has probability 0.5 for every document.
    """
    with scratch_space(docs.sparkSession) as scratch:
        known_labels = checkpoint_and_clean_shuffle(
            scratch,
            _get_consensus_labels(
                labels.selectExpr(
                    "doc_id",
                    *(
                        f"{cond} AS {defect}"
                        for defect, cond in DEFECT_CONDITIONS.items()
                    ),
                )
            ),
        )
        input_cols = _view_inputs(config.attributes)
        inputs = docs.select(
            "doc_id", *(column.alias(name) for name, column in input_cols.items())
        )
        pages = inputs.withColumn("page", xxhash64("text", "attributes"))
        schema = "doc_id long, page long, content binary, metadata binary"
        views = checkpoint_and_clean_shuffle(
            scratch, map_batches(pages, _with_views, schema, _TEXT_BATCH_BYTES)
        )

        sample = _sample_labelled_pages(views, known_labels, config.max_labelled)
        is_holdout = np.arange(sample.num_rows) % config.holdout == config.holdout - 1
        train_sets = dict.fromkeys(VIEWS, sample.filter(~is_holdout))
        calibration_set = sample.filter(is_holdout)
        models = {
            defect: _fit_defect_model(defect, train_sets, calibration_set)
            for defect in DEFECT_CONDITIONS
        }
        pseudo_label_counts, used_pages = dict.fromkeys(VIEWS, 0), sample.select(
            ["page"]
        )
        for _ in range(config.rounds):
            pseudo_labels = _select_pseudo_labels(
                views, known_labels, used_pages, models, config, scratch
            )
            if not pseudo_labels.num_rows:
                break
            used_pages = pa.concat_tables(
                [used_pages, pseudo_labels.select(["page"])], promote_options="default"
            )
            for teacher, student in (VIEWS, VIEWS[::-1]):
                new_examples = pseudo_labels.filter(
                    pc.field("teacher") == teacher
                ).select(sample.column_names)
                train_sets[student] = pa.concat_tables(
                    [train_sets[student], new_examples], promote_options="default"
                )
                pseudo_label_counts[teacher] += new_examples.num_rows
            models = {
                defect: _fit_defect_model(defect, train_sets, calibration_set)
                for defect in DEFECT_CONDITIONS
            }
    return QualityModel(models, config.attributes, pseudo_label_counts)


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CotrainingConfig = CotrainingConfig()
) -> DataFrame:
    """Co-train on ``docs`` and score them all; see ``cotrain`` and ``QualityModel.score``."""
    return cotrain(docs, labels, config).score(docs)


def _view_inputs(attributes: Sequence[str]) -> dict[str, Column]:
    attribute_hashes = array(
        *(xxhash64(lit(name), col(name).cast("string")) for name in attributes)
    )
    return {"text": as_text(), "attributes": attribute_hashes.cast("array<long>")}


def _compute_views(batch: pa.RecordBatch) -> dict:
    return {
        "content": extract_content_features(batch),
        "metadata": extract_metadata_features(batch),
    }


def _with_views(batch: pa.RecordBatch) -> dict:
    return {"doc_id": batch["doc_id"], "page": batch["page"], **_compute_views(batch)}


def _get_consensus_labels(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per key, keeping each defect's label only if all its non-null values agree."""
    consensus_cols = (
        when(F.min(defect) == F.max(defect), F.min(defect)).alias(defect)
        for defect in DEFECT_CONDITIONS
    )
    return (
        labels.groupBy(key)
        .agg(*consensus_cols)
        .dropna(subset=key)
        .dropna("all", subset=list(DEFECT_CONDITIONS))
    )


def _sample_labelled_pages(
    views: DataFrame, known_labels: DataFrame, sample_size: int
) -> pa.Table:
    """Sample labelled pages uniformly by taking those with the smallest hashes."""
    labelled = skew_safe_join(
        views.select("doc_id", "page"), known_labels, "doc_id", ["page"], "inner"
    )
    return _fetch_views(
        views,
        _get_consensus_labels(labelled, "page")
        .orderBy("page")
        .limit(sample_size)
        .toArrow(),
    )


def _fetch_views(views: DataFrame, pages: pa.Table) -> pa.Table:
    """Add the view columns to a bounded table of pages."""
    page_keys = broadcast(views.sparkSession.createDataFrame(pages.select(["page"])))
    page_features = first_n_per_key(
        views.join(page_keys, "page", "left_semi"), ["page"], ["doc_id"]
    ).toArrow()
    page_features = page_features.take(
        pc.index_in(pages["page"], page_features["page"])
    )
    return pa.table(
        pages.columns + [page_features[view] for view in VIEWS],
        pages.column_names + list(VIEWS),
    )


def _fit_defect_model(
    defect: str, train_sets: Mapping[str, pa.Table], calibration_set: pa.Table
) -> DefectModel:
    def filter_labelled(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        table = table.filter(table[defect].is_valid())
        return table, table[defect].to_numpy().astype(bool)

    holdout, holdout_labels = filter_labelled(calibration_set)
    classifiers = {}
    for view in VIEWS:
        train, train_labels = filter_labelled(train_sets[view])
        classifiers[view] = Classifier.fitted(train[view], train_labels).calibrated(
            holdout[view], holdout_labels
        )
    # Assume independent views (sum the log odds, count the base rate once), then refine on the holdout labels.
    baseline = DefectModel(classifiers, np.array([1, 1, -log_odds(holdout_labels)]))
    return DefectModel(
        classifiers,
        fit_weights(baseline.view_logits(holdout), holdout_labels, baseline.blend),
    )


def _select_pseudo_labels(
    views: DataFrame,
    known_labels: DataFrame,
    used_pages: pa.Table,
    models: Mapping[str, DefectModel],
    config: CotrainingConfig,
    scratch: ScratchSpace,
) -> pa.Table:
    """Select each ``teacher`` view's most confident predictions on unlabelled, unused pages, one label per row.

    Pages are hashed into ``per_round`` buckets, and the most confident page is taken from each. Unlike a global
    ranking, this avoids sending all candidates for a predicted class to a single task.
    """
    defect_views = [(defect, view) for defect in models for view in VIEWS]

    def compute_logits(batch: pa.RecordBatch) -> dict:
        logits = {
            f"{defect}_{view}": models[defect].views[view].logits(batch[view])
            for defect, view in defect_views
        }
        return {"doc_id": batch["doc_id"], "page": batch["page"], **logits}

    schema = "doc_id long, page long" + "".join(
        f", {defect}_{view} double" for defect, view in defect_views
    )
    scores = checkpoint_and_clean_shuffle(
        scratch, map_batches(views, compute_logits, schema)
    )
    unused = scores.join(
        broadcast(views.sparkSession.createDataFrame(used_pages)), "page", "left_anti"
    )
    candidates = (
        skew_safe_join(unused, known_labels, "doc_id", ["page"], "left_anti")
        .drop("doc_id")
        .distinct()
    )
    stack_args = ", ".join(
        f"'{defect}', '{view}', {defect}_{view}" for defect, view in defect_views
    )
    predictions = candidates.selectExpr(
        "page", f"stack({len(defect_views)}, {stack_args}) AS (fault, teacher, logit)"
    )
    confident = predictions.filter(
        F.abs("logit") >= float(np.log(config.confidence / (1 - config.confidence)))
    )
    bucketed = confident.withColumns(
        {"verdict": col("logit") > 0, "lane": pmod("page", lit(config.per_round))}
    )
    top_per_bucket = first_n_per_key(
        bucketed,
        ["fault", "teacher", "verdict", "lane"],
        [desc(F.abs("logit")), "page"],
    )
    label_cols = (
        when(col("fault") == defect, col("verdict")).alias(defect) for defect in models
    )
    pseudo_labels = top_per_bucket.select(
        "page", "teacher", "fault", *label_cols
    ).toArrow()
    return _fetch_views(
        views,
        pseudo_labels.sort_by(
            [(name, "ascending") for name in ("page", "teacher", "fault")]
        ),
    )
