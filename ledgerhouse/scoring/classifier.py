"""Logistic regression on SQL-defined features, shared by the fraud, default and churn models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerhouse.functions.columns import derive, alias_columns, summarize
from ledgerhouse.functions.money import safe_divide
from ledgerhouse.scoring.model_store import ModelStore

# Feature hashing avoids a pass to index categorical values and keeps the model size independent of cardinality.
NUM_HASHED_FEATURES = 1 << 13


@dataclass(frozen=True)
class Classifier:
    """Binary classifier that predicts the boolean ``label`` column and outputs the ``probability`` column.

    ``numeric`` expressions should be roughly standardized (mean 0, standard deviation 1); nulls are
    imputed as 0. ``baselines`` are existing scores in [0, 1] that are evaluated alongside the model.
    """

    label: str
    probability: str
    numeric: Mapping[str, str]
    categorical: Mapping[str, str]
    baselines: Mapping[str, str] = field(default_factory=dict)
    prior_strength: float = 4.0

    def train(self, df: DataFrame, store: ModelStore) -> None:
        """Fit and save a model on the labelled rows. If either class is missing, save only the base rate."""
        train_df = df.dropna(subset=self.label).select(
            *alias_columns(_label=f"double({self.label})", **self._predictors())
        )
        row_count, positive_count = train_df.selectExpr(
            "count(*)", "count_if(_label = 1)"
        ).first()
        model = None
        if 0 < positive_count < row_count:
            hasher = FeatureHasher(
                numFeatures=NUM_HASHED_FEATURES,
                inputCols=list(self._predictors()),
                outputCol="features",
            )
            # A fixed prior on the weights regularizes small samples and has little effect on large ones.
            regression = LogisticRegression(
                labelCol="_label",
                regParam=self.prior_strength / row_count,
                standardization=False,
                tol=1e-5,
            )
            model = Pipeline(stages=[hasher, regression]).fit(train_df)
        store.save(
            model, examples=row_count, base_rate=(positive_count + 1) / (row_count + 2)
        )

    def score(self, df: DataFrame, store: ModelStore) -> DataFrame:
        """Add the probability predicted by the saved model, or the base rate if no model was fitted."""
        model, metadata = store.load()
        if model is None:
            return df.withColumn(self.probability, lit(metadata["base_rate"]))
        predictions = model.transform(derive(df, **self._predictors()))
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias(self.probability)
        )

    def backtest(
        self, train_df: DataFrame, test_df: DataFrame, store: ModelStore
    ) -> DataFrame:
        """Train on ``train_df``, score ``test_df``, save the scores and their ROC AUC, and return the scores."""
        self.train(train_df, store)
        scored = store.scores.replace(self.score(test_df, store)).read()
        score_exprs = {self.probability: self.probability, **self.baselines}
        store.quality.replace(compute_roc_auc(scored, self.label, score_exprs))
        return scored

    def _predictors(self) -> dict[str, str]:
        numeric_exprs = {
            f"_{name}": f"coalesce(double({expr}), 0)"
            for name, expr in self.numeric.items()
        }
        return numeric_exprs | {
            f"_{name}": f"string({expr})" for name, expr in self.categorical.items()
        }


def compute_roc_auc(
    scored: DataFrame, label: str, score_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute the ROC AUC of each score, using a 10,001-bin histogram to avoid a global sort."""
    columns = alias_columns(
        _label=label,
        **{name: f"round(double({expr}), 4)" for name, expr in score_exprs.items()},
    )
    binned = (
        scored.select(*columns)
        .dropna(subset="_label")
        .unpivot("_label", list(score_exprs), "score", "step")
    )
    histogram = summarize(
        binned,
        ["score", "step"],
        hits="count_if(_label)",
        misses="count_if(NOT _label)",
    )
    negatives_below = "sum(misses) OVER (PARTITION BY score ORDER BY step) - misses / 2"
    return summarize(
        derive(histogram, outranked=negatives_below),
        ["score"],
        positives="sum(hits)",
        negatives="sum(misses)",
        roc_auc=safe_divide("sum(hits * outranked)", "double(sum(hits)) * sum(misses)"),
    )
