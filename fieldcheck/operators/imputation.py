"""Impute missing numeric values from a row's other answers rather than with a constant.

The model is additive: a mean plus one effect per category. Effects are stored in DataFrames, so
features may have any cardinality. Fitting uses greedy backfitting: each step selects the feature
that explains the most residual variance and adds its per-category mean residuals, with shrinkage
based on the category counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import array, identifier, literal, typed, working_name
from fieldcheck.functions.text import strip
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint

MAX_STEPS = 25

# Fit a feature only if its between-category variation exceeds chance by this many standard errors.
_SIGNIFICANCE = 2.0
# Stop when the next step would explain less than this fraction of the residual variance.
_MIN_GAIN = 1e-4


@dataclass(frozen=True)
class AdditiveModel:
    """A global mean and a table of ``answer`` and ``effect`` for each selected feature."""

    mean: float
    effects: Mapping[str, DataFrame]

    def predict(
        self, df: DataFrame, output_column: str, lower: float, upper: float
    ) -> DataFrame:
        """Add a prediction column, clipped to the bounds. Unseen categories have no effect."""
        columns = [*map(identifier, df.columns)]
        terms = [literal(self.mean)]
        for feature, table in self.effects.items():
            category_column = working_name("answer")
            effect_column = working_name("effect")
            df = df.withColumn(
                category_column, F.expr(_normalized_feature_expr(feature))
            )
            df = Lookup(
                table.toDF(category_column, effect_column), [category_column]
            ).attach(df)
            terms.append(f"nvl({effect_column}, 0)")
        lower_clipped = f"greatest({' + '.join(terms)}, {typed(lower, 'double')})"
        return df.selectExpr(
            *columns,
            f"least({lower_clipped}, {typed(upper, 'double')}) AS {output_column}",
        )


def fit_additive_model(
    train_df: DataFrame, features: Sequence[str], target: str
) -> AdditiveModel | None:
    """Fit the model on all rows with trimmed, lowercased features. Return None for empty input."""
    feature_columns = [f"answer_{index}" for index in range(len(features))]
    group_stats = checkpoint(
        train_df.selectExpr(
            *(
                f"{_normalized_feature_expr(name)} AS {alias}"
                for name, alias in zip(features, feature_columns)
            ),
            f"double({identifier(target)}) AS y",
        )
        .groupBy(*feature_columns)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(y) AS residual"),
            F.expr("var_pop(y) * count(*) AS scatter"),
        )
    )
    (mean,) = group_stats.selectExpr("sum(n * residual) / sum(n)").first()
    if mean is None:
        return None
    group_stats = group_stats.withColumn("residual", F.col("residual") - mean)
    updates_by_feature: dict[str, DataFrame] = {}
    for _ in range(MAX_STEPS):
        category_stats = checkpoint(
            _aggregate_by_category(group_stats, feature_columns)
        )
        gain, penalty, index = max(
            map(_score_feature, _aggregate_by_feature(category_stats).collect())
        )
        if gain < _MIN_GAIN:
            break
        selected_stats = category_stats.filter(f"feature = {index}")
        step_effects = selected_stats.selectExpr(
            "answer", f"total / (n + {literal(penalty)}) AS effect"
        )
        step_lookup = Lookup(step_effects, ["answer"])
        group_stats = step_lookup.attach(group_stats, on=[feature_columns[index]])
        group_stats = checkpoint(
            group_stats.withColumn("residual", F.expr("residual - effect")).drop(
                "effect"
            )
        )
        previous_updates = updates_by_feature.get(
            features[index], step_lookup.table.limit(0)
        )
        updates_by_feature[features[index]] = previous_updates.union(step_lookup.table)
    effects = {
        name: updates.groupBy("answer").agg(F.sum("effect").alias("effect"))
        for name, updates in updates_by_feature.items()
    }
    return AdditiveModel(mean, effects)


def _normalized_feature_expr(feature: str) -> str:
    return f"lower({strip(f'string({identifier(feature)})')})"


def _aggregate_by_category(
    group_stats: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    return (
        group_stats.selectExpr(
            "*", f"posexplode({array(feature_columns)}) AS (feature, answer)"
        )
        .groupBy("feature", "answer")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * residual) AS total"),
            F.expr("sum(scatter + n * residual * residual) AS squares"),
        )
    )


def _aggregate_by_feature(category_stats: DataFrame) -> DataFrame:
    """Return per-feature counts and sums of squares for an ANOVA of the residuals."""
    return category_stats.groupBy("feature").agg(
        F.expr("count(*) AS answers"),
        F.expr("sum(n) AS rows"),
        F.expr("sum(total * total / n) AS between"),
        F.expr("sum(squares) AS squares"),
    )


def _score_feature(sums: Row) -> tuple[float, float, int]:
    """Return a feature's explained variance ratio, ridge penalty and index.

    The penalty is noise variance divided by effect variance, both method-of-moments estimates.
    """
    if sums.rows == sums.answers or sums.squares < 1e-12 * sums.rows:
        return 0.0, 0.0, sums.feature
    noise_variance = max(sums.squares - sums.between, 0) / (sums.rows - sums.answers)
    explained = sums.between - sums.answers * noise_variance
    if explained <= _SIGNIFICANCE * math.sqrt(2 * sums.answers) * noise_variance:
        return 0.0, 0.0, sums.feature
    return (
        explained / sums.squares,
        noise_variance * sums.rows / explained,
        sums.feature,
    )
