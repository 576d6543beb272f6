"""Train a logistic regression on historical examples and publish the model with its scores.

The model is a table of weights that analysts can read: one per numeric feature, and one per category
of each categorical feature, regardless of cardinality. Categories are target-encoded as smoothed
log odds, so rare categories have little effect on a score and unseen ones have none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import literal
from tallyhouse.plans.parallelism import broadcast_if_small, union_all
from tallyhouse.plans.staging import staged, stage_with_metrics
from tallyhouse.sources.store import Tables

# Precision of the prior that shrinks weights toward 0 (L2 regularization). Only matters for small training sets.
_PRIOR_STRENGTH = 4.0
# Smoothing pseudo-count: each category is treated as having this many extra examples at the base rate.
_PRIOR_EXAMPLES = 20
# Target encoding is computed out of fold to prevent label leakage.
_FOLDS = 5


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean column `label` from numeric and categorical (string) `features`."""

    name: str
    key: tuple[str, ...]
    label: str
    features: tuple[str, ...]

    def train_and_score(self, examples: DataFrame, output: Tables) -> DataFrame:
        """Fit on the rows where `is_training`, score the others, and publish weights and scores."""
        examples, metrics = stage_with_metrics(
            examples.selectExpr(*self.key, self.label, "is_training", *self.features),
            count="count_if(is_training)",
            positives=f"count_if(is_training AND {self.label})",
        )
        model = staged(self._fit(examples.filter("is_training"), **metrics))
        scores = self.score(examples.filter("NOT is_training"), model)
        published = output.publish(
            {f"{self.name}_model": model, f"{self.name}_scores": scores}
        )
        return published.result(f"{self.name}_scores")

    def saved_model(self, output: Tables) -> DataFrame:
        """Load the published `feature`, `category` and `weight` rows. The row with a null feature is the intercept."""
        return output.result(f"{self.name}_model")

    def score(self, examples: DataFrame, model: DataFrame) -> DataFrame:
        """Return each example's key, label and `score`, the predicted probability that the label is true."""
        numeric_weights, num_categories = model.selectExpr(
            "collect_list(IF(category IS NULL, struct(feature, weight), NULL))",
            "count(category)",
        ).first()
        terms = sorted(
            f"{weight}D * {_numeric_feature_sql(feature or '1')}"
            for feature, weight in numeric_weights
        )
        for name in self._text_features(examples):
            weights = model.filter(f"feature = '{name}'").selectExpr(
                f"category AS {name}", f"weight AS _{name}"
            )
            examples = examples.join(
                broadcast_if_small(weights, num_categories), name, "left"
            )
            terms.append(_numeric_feature_sql(f"_{name}"))
        return examples.selectExpr(
            *self.key, self.label, f"1 / (1 + exp(-({' + '.join(terms)}))) AS score"
        )

    def _text_features(self, examples: DataFrame) -> list[str]:
        return [
            name
            for name, sql_type in examples.dtypes
            if name in self.features and sql_type == "string"
        ]

    def _fit(self, examples: DataFrame, count: int, positives: int) -> DataFrame:
        base_rate = (positives + 1) / (count + 2)
        categorical_cols = self._text_features(examples)
        examples = examples.selectExpr(
            "*", f"pmod(hash({', '.join(self.key)}), {_FOLDS}) AS _fold"
        )
        encodings, metrics = stage_with_metrics(
            self._category_odds(examples, categorical_cols, base_rate),
            categories="count(*)",
        )
        for name in categorical_cols:
            lookup = encodings.filter(f"feature = '{name}'").selectExpr(
                f"category AS {name}", "without_fold"
            )
            examples = examples.join(
                broadcast_if_small(lookup, metrics["categories"]), name, "left"
            )
            examples = examples.withColumn(name, F.expr("without_fold[_fold]")).drop(
                "without_fold"
            )
        variance_checks = {
            name: f"min({_numeric_feature_sql(name)}) < max({_numeric_feature_sql(name)})"
            for name in self.features
        }
        examples, has_variance = stage_with_metrics(examples, **variance_checks)

        weights = {None: math.log(base_rate / (1 - base_rate))}
        if 0 < positives < count and (
            feature_cols := [name for name in self.features if has_variance[name]]
        ):
            # Iteratively reweighted least squares needs about five passes where gradient methods need dozens.
            regression = GeneralizedLinearRegression(
                family="binomial",
                regParam=_PRIOR_STRENGTH / (count * base_rate * (1 - base_rate)),
                tol=0.01,
            )
            vector = array_to_vector(
                F.expr(f"array({', '.join(map(_numeric_feature_sql, feature_cols))})")
            ).alias("features")
            fitted = regression.fit(
                examples.select(F.expr(f"double({self.label}) AS label"), vector)
            )
            weights = {
                None: fitted.intercept,
                **dict(zip(feature_cols, fitted.coefficients.toArray().tolist())),
            }

        category_weights = [
            encodings.filter(f"feature = '{name}'").selectExpr(
                "feature", "category", f"log_odds * {coef}D AS weight"
            )
            for name in categorical_cols
            if (coef := max(weights.pop(name, 0), 0))
        ]
        values_sql = ", ".join(
            f"(string({literal(name)}), string(NULL), {weight}D)"
            for name, weight in weights.items()
        )
        numeric_weights = examples.sparkSession.sql(
            f"VALUES {values_sql} AS model(feature, category, weight)"
        )
        return union_all([numeric_weights, *category_weights])

    def _category_odds(
        self, examples: DataFrame, categorical_cols: list[str], base_rate: float
    ) -> DataFrame:
        """Compute smoothed log odds relative to the base rate per feature and category, overall and out of fold."""

        def log_odds_sql(condition: str) -> str:
            positives = f"count_if({condition} AND {self.label}) / {base_rate}D + {_PRIOR_EXAMPLES}"
            negatives = f"count_if({condition} AND NOT {self.label}) / {1 - base_rate}D + {_PRIOR_EXAMPLES}"
            return f"ln(({positives}) / ({negatives}))"

        map_entries = ", ".join(f"'{name}', {name}" for name in categorical_cols)
        out_of_fold = ", ".join(
            log_odds_sql(f"_fold <> {fold}") for fold in range(_FOLDS)
        )
        return (
            examples.selectExpr(
                self.label, "_fold", f"explode(map({map_entries})::map<string,string>)"
            )
            .filter("value IS NOT NULL")
            .groupBy(F.expr("key AS feature"), F.expr("value AS category"))
            .agg(
                F.expr(f"{log_odds_sql('true')} AS log_odds"),
                F.expr(f"array({out_of_fold}) AS without_fold"),
            )
        )


def log_scale(expr: str) -> str:
    """Return SQL for ln(1 + expr), treating null and negative values as 0."""
    return f"log1p(greatest(CAST({expr} AS double), 0D))"


def _numeric_feature_sql(feature: str) -> str:
    return f"coalesce(CAST({feature} AS double), 0D)"
