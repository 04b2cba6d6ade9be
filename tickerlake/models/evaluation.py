"""Model predictions and their evaluation metrics on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from tickerlake.operators.ordering import build_ordered_groups
from tickerlake.sources.layers import Layer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    predictions: DataFrame
    scores: DataFrame

    def reported(self, output_layer: Layer, name: str) -> DataFrame:
        """Write and log the single row of metrics, and return the predictions."""
        scores_df = output_layer.table(
            f"{name}_scores", dict(self.scores.dtypes)
        ).overwrite(self.scores)
        log.info("%s: %s", name, scores_df.first().asDict())
        return self.predictions


def linear_score(feature_cols: list[str], model) -> Column:
    """Return a fitted model's linear predictor as a native column expression that Spark can compile."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return sum(terms, lit(float(model.intercept)))


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, key_col: str
) -> DataFrame:
    """Return one row with the exact ROC AUC, computed from rank sums using average ranks for ties."""
    ranked_df = (
        build_ordered_groups(
            df.select(score_col, label_col, key_col), [], [score_col, key_col]
        )
        .with_position()
        .rows()
    )
    score_groups_df = ranked_df.groupBy(score_col).agg(
        avg("position").alias("rank"),
        count_if(label_col).alias("hits"),
        count("*").alias("rows"),
    )
    positives = F.sum("hits")
    negatives = F.sum(col("rows") - col("hits"))
    mann_whitney_u = F.sum(col("rank") * col("hits")) - positives / 2 * (positives - 1)
    return score_groups_df.agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(try_divide(mann_whitney_u, positives), negatives).alias(
            "area_under_roc"
        ),
    )
