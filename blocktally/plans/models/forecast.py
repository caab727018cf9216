"""Forecast each qualifying builder's block count for the next report day.

The prediction is `scale` times a weighted average of the previous day's count and the mean over
the key's active days in the trailing week. A grid search selects the weights and the mean type
(arithmetic or geometric) that minimise absolute error on the training days. New builders churn
more than established ones, so each tenure is fitted separately and shrunk towards the pooled fit.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktally.functions.times import REPORT_ENDS, timestamp_literal
from blocktally.operators.counting import window_totals
from blocktally.operators.ranking import top_k
from blocktally.rules import BLOCK_THRESHOLD
from blocktally.workspace import checkpoint

MAX_TENURE = 4
# Prior strength: the pooled loss counts as this many examples in each tenure's fit.
PRIOR_EXAMPLES = 30
SMOOTHINGS = [step / 4 for step in range(5)]
SCALES = [step / 20 for step in range(31)]

_WEIGHT_COLUMNS = ("geometric", "smoothing", "scale")
_WEEK_MEAN_SQL = "if(geometric, geometric_mean, arithmetic_mean)"
_PREDICTION_SQL = (
    f"scale * ((1 - smoothing) * prev_blocks + smoothing * {_WEEK_MEAN_SQL})"
)


def build_forecast_examples(
    daily_counts: DataFrame, threshold: int = BLOCK_THRESHOLD
) -> DataFrame:
    """Build one example per non-empty report day and key that exceeded `threshold` the day before.

    `blocks` is the target. `prev_blocks`, both weekly means and `tenure` use only earlier days.
    """
    counts = daily_counts.withColumn("day", REPORT_ENDS.floor("report_end"))
    builder_window = Window.partitionBy("builder_pubkey").orderBy("day")
    trailing_week = builder_window.rangeBetween(-6, 0)
    next_day = builder_window.rangeBetween(1, 1)
    examples = counts.select(
        REPORT_ENDS.time_of(F.col("day") + 1).alias("report_end"),
        "builder_pubkey",
        F.col("blocks").alias("prev_blocks"),
        F.exp(F.avg(F.ln("blocks")).over(trailing_week)).alias("geometric_mean"),
        F.avg("blocks").over(trailing_week).alias("arithmetic_mean"),
        F.least(F.count("*").over(trailing_week), F.lit(MAX_TENURE)).alias("tenure"),
        F.coalesce(F.sum("blocks").over(next_day), F.lit(0)).alias("blocks"),
    ).filter(F.col("prev_blocks") > max(threshold, 0))
    # Safe to broadcast: one row per calendar day.
    non_empty_days = F.broadcast(
        window_totals(daily_counts, ["report_end"]).filter("total > 0")
    )
    return examples.join(non_empty_days, "report_end").drop("total")


def fit(examples: DataFrame) -> DataFrame:
    """Grid search the weights in a single pass, returning (tenure, geometric, smoothing, scale)."""
    # Round to integer thousandths so that floating-point summation order cannot affect ties.
    abs_error = F.expr(f"bigint(1000 * abs({_PREDICTION_SQL} - blocks) + 0.5)")
    loss_sql = f"sum(if(seen = tenure, error, 0)) + {PRIOR_EXAMPLES} * sum(error) / sum(n_examples)"
    losses = (
        examples.withColumn("geometric", F.explode(F.lit([False, True])))
        .withColumn("smoothing", F.explode(F.lit(SMOOTHINGS)))
        .withColumn("scale", F.explode(F.lit(SCALES)))
        .groupBy(F.col("tenure").alias("seen"), *_WEIGHT_COLUMNS)
        .agg(F.sum(abs_error).alias("error"), F.count("*").alias("n_examples"))
        .withColumn("tenure", F.explode(F.sequence(F.lit(1), F.lit(MAX_TENURE))))
        .groupBy("tenure", *_WEIGHT_COLUMNS)
        .agg(F.expr(loss_sql).alias("loss"))
    )
    order_by = [F.col("loss"), F.expr("abs(scale - 1)"), *map(F.col, _WEIGHT_COLUMNS)]
    return top_k(losses, order_by, 1, ["tenure"]).select("tenure", *_WEIGHT_COLUMNS)


def predict(weights: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `predicted_blocks`, falling back to `prev_blocks` if the training set was empty."""
    # Safe to broadcast: one row per tenure.
    examples_with_weights = examples.join(F.broadcast(weights), "tenure", "left")
    return examples_with_weights.selectExpr(
        *examples.columns,
        f"coalesce({_PREDICTION_SQL}, prev_blocks) AS predicted_blocks",
    )


def backtest(daily_counts: DataFrame, train_until: datetime) -> DataFrame:
    """Train on days ending by `train_until` and return predictions and actuals for later days."""
    examples = checkpoint(build_forecast_examples(daily_counts))
    is_training = F.col("report_end") <= timestamp_literal(train_until)
    return predict(
        fit(examples.filter(is_training)), examples.filter(~is_training)
    ).select(
        "report_end", "builder_pubkey", "prev_blocks", "blocks", "predicted_blocks"
    )
