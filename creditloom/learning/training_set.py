"""Split labelled applicants into fit and validation sets and standardise their features."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import constant_array, seeded_hash
from creditloom.learning.cuts import Cuts
from creditloom.learning.passes import Learner, TrainingGroup, train
from creditloom.learning.trees import TreeModel, predict_probabilities
from creditloom.operators.applicant_table import ApplicantTable
from creditloom.operators.applicants import filter_labelled, select_features
from creditloom.operators.roc import count_classes
from creditloom.operators.sampling import FIT, VALIDATION, with_validation_split
from creditloom.operators.scaling import Scaler
from creditloom.operators.thresholds import CONFUSION_COLUMNS, evaluate
from creditloom.settings import SEED, TRAIN
from creditloom.sources.scratch import materialize
from creditloom.sources.small import create_small_table

log = logging.getLogger(__name__)

_METRIC_COLUMNS = ["threshold", *CONFUSION_COLUMNS, "hard_label_auc", "f1", "auc"]
_REPORT_SCHEMA = (
    "model_name string, n_fit long, n_validation long, n_positive long, threshold double, "
    "tn long, fp long, fn long, tp long, hard_label_auc double, f1 double, roc_auc double"
)


def prepare_training_rows(
    rows: DataFrame, identity: Sequence[str] = ("uid",), seed: int = SEED
) -> DataFrame:
    """Project `rows` to the `TrainingGroup` schema. `identity` must form a unique key."""
    sampling_hash = seeded_hash(seed, "training", *identity)
    input_col = "codes" if "codes" in rows.columns else "features"
    return rows.select(input_col, "target", sampling_hash.alias("chance"))


def explode_scores(
    rows: DataFrame, scores: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode the `scores` array into rows of (*passthrough_cols, target, score_no, score).

    Scores are computed once and materialized as arrays, since checkpoint cost grows with row count.
    """
    scored_df = materialize(
        rows.select(*passthrough_cols, "target", scores.alias("scores"))
    )
    exploded_scores = F.posexplode_outer("scores").alias("score_no", "score")
    return scored_df.select(*passthrough_cols, "target", exploded_scores)


@dataclass(frozen=True)
class TrainingSet:
    """Rows of (uid, target, part, features). Scaler, cuts and models are fitted on the fit set."""

    rows: DataFrame
    feature_names: Sequence[str]
    scaler: Scaler

    @classmethod
    def of(
        cls,
        applicants: ApplicantTable,
        features: Sequence[str] | None = None,
        seed: int = SEED,
    ) -> "TrainingSet":
        """Build from an applicant table's train split, using `features` (all by default)."""
        is_train = F.col("split") == TRAIN
        feature_names = applicants.feature_names
        if features is not None:
            selected_df = select_features(
                applicants.filled.filter(is_train), feature_names, features
            )
            return cls.prepare(selected_df, features, seed)
        rows = with_validation_split(
            filter_labelled(applicants.compact.filter(is_train)).drop("split"),
            seed=seed,
        )
        scaler = Scaler.fit(
            rows.filter(F.col("part") == FIT), len(feature_names), applicants.unpacker
        )
        return cls(
            materialize(scaler.transform_compact(rows, applicants.unpacker)),
            feature_names,
            scaler,
        )

    @classmethod
    def prepare(
        cls, filled: DataFrame, feature_names: Sequence[str], seed: int = SEED
    ) -> "TrainingSet":
        """Split and scale rows of (uid, target, features), dropping unlabelled rows."""
        rows = with_validation_split(
            filter_labelled(filled).select("uid", "target", "features"), seed=seed
        )
        scaler = Scaler.fit(rows.filter(F.col("part") == FIT), len(feature_names))
        return cls(materialize(scaler.transform(rows)), feature_names, scaler)

    @property
    def fit_part(self) -> DataFrame:
        return self.rows.filter(F.col("part") == FIT)

    @property
    def validation_part(self) -> DataFrame:
        return self.rows.filter(F.col("part") == VALIDATION)

    def train(self, *learners: Learner) -> list[TreeModel]:
        """Train all learners together on the fit set."""
        learners_by_bins = {}
        for learner in learners:
            learners_by_bins.setdefault(learner.settings.max_bins, []).append(learner)
        rows = prepare_training_rows(self.fit_part)
        train(
            [
                TrainingGroup(rows, Cuts.fit(rows, max_bins), group)
                for max_bins, group in learners_by_bins.items()
            ]
        )
        return [learner.model for learner in learners]

    def report(self, models: Mapping[str, TreeModel]) -> DataFrame:
        """Log and return each model's best threshold and its validation metrics.

        If the validation set is missing a class, only the model name and row counts are populated.
        """
        scores_df = explode_scores(
            self.validation_part, predict_probabilities(list(models.values()))
        )
        name_col = constant_array(models, "string")[F.col("score_no")].alias(
            "model_name"
        )
        metrics_df = evaluate(scores_df, ["score_no"]).select(
            name_col, *_METRIC_COLUMNS
        )
        metrics = {model_name: values for model_name, *values in metrics_df.collect()}

        class_counts = {
            part: counts for part, *counts in count_classes(self.rows, "part").collect()
        }
        fit_counts = class_counts.get(FIT, [0, 0])
        validation_counts = class_counts.get(VALIDATION, [0, 0])
        row_counts = (sum(fit_counts), sum(validation_counts), validation_counts[0])
        rows = [
            (name, *row_counts, *metrics.get(name, [None] * len(_METRIC_COLUMNS)))
            for name in models
        ]
        report_df = create_small_table(self.rows.sparkSession, rows, _REPORT_SCHEMA)
        for row in rows:
            log.info("validation: %s", dict(zip(report_df.columns, row, strict=True)))
        return report_df

    def top_features(self, model: TreeModel, top_n: int = 10) -> DataFrame:
        """Return the `top_n` features by importance, ranked in `place`. Ties are broken by name."""
        importances = zip(
            self.feature_names, model.importances(len(self.feature_names)), strict=True
        )
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))[:top_n]
        rows = [(rank, *pair) for rank, pair in enumerate(ranked, start=1)]
        schema = "place int, feature string, importance double"
        return create_small_table(self.rows.sparkSession, rows, schema)
