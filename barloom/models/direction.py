"""Logistic regression for the probability that a symbol closes higher on the next trading day."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.averages import SMA_WINDOWS
from barloom.analytics.closes import MAX_DAILY_RETURN, daily_closes, with_daily_return
from barloom.models.saved import model_path, report_metrics, save_model
from barloom.operators.moving import moving_means
from barloom.operators.series import Series
from barloom.sources.scratch import materialize

# Features use only data available at the day's close. With too little history, a feature defaults to a neutral 0.
FEATURES = {
    "daily_return": "daily_return",
    "return_sign": "signum(daily_return)",
    "return_size": "abs(daily_return)",
    "previous_return": "coalesce(previous_return, 0)",
    **{
        f"above_{name}": f"greatest(least(coalesce(close / {name} - 1, 0), {MAX_DAILY_RETURN}D), -{MAX_DAILY_RETURN}D)"
        for name in SMA_WINDOWS
    },
}

MAX_ITERATIONS = 25

_MIN_PROBABILITY = 1e-6
_ROC_STEPS = 10_000


def build_examples(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Build `FEATURES`, `next_date` and the `went_up` label for each symbol and day with a return that day and the next."""
    series = Series.whole(
        with_daily_return(daily_closes(bars, trading_days)), ["symbol"], ["session"]
    )
    # A return requires a close on the previous trading day, so if the next row has one, it is the next trading day.
    series = series.with_columns(
        previous_return=F.lag("daily_return").over(series.window),
        went_up=F.lead("daily_return").over(series.window) > 0,
        next_date=F.lead("session_date").over(series.window),
    )
    daily = moving_means(
        series, {name: ("close", n) for name, n in SMA_WINDOWS.items()}
    ).to_frame()
    return daily.where("daily_return IS NOT NULL AND went_up IS NOT NULL").selectExpr(
        "symbol",
        "session_date",
        "next_date",
        "went_up",
        *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
    )


def fit(
    training: DataFrame, location: str, max_iterations: int = MAX_ITERATIONS
) -> bool:
    """Fit and save the model, and return whether it converged. An empty training set saves the constant 0.5 baseline.

    Regularisation is inversely proportional to the number of examples, which limits overfitting on small datasets.
    """
    num_examples, model = training.count(), None
    if num_examples:
        regression = LogisticRegression(
            family="binomial",
            regParam=10 / num_examples,
            maxIter=max_iterations,
            tol=1e-5,
        )
        model = regression.fit(
            _assemble_features(
                training.withColumn("label", F.col("went_up").cast("double"))
            )
        )
    save_model(training.sparkSession, location, model)
    return model is None or model.summary.totalIterations < max_iterations


def score(rows: DataFrame, location: str) -> DataFrame:
    """Predict `p_up` for each example using the saved model."""
    p_up = F.lit(0.5)
    if path := model_path(rows.sparkSession, location):
        rows = LogisticRegressionModel.load(path).transform(_assemble_features(rows))
        p_up = vector_to_array("probability")[1]
    p_up = F.least(
        F.greatest(p_up, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return rows.select("symbol", "session_date", "went_up", p_up.alias("p_up"))


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute log loss, accuracy and ROC AUC from aggregates over a fixed number of probability bins."""
    bins = scored.groupBy(F.round(F.col("p_up") * _ROC_STEPS).alias("step")).agg(
        F.expr("count_if(went_up) AS ups"),
        F.expr("count_if(NOT went_up) AS others"),
        F.expr("count_if(went_up = (p_up > 0.5)) AS correct"),
        F.expr("sum(-ln(IF(went_up, p_up, 1 - p_up))) AS loss"),
    )
    cumulative = bins.withColumn(
        "others_so_far",
        F.sum("others").over(Window.partitionBy(F.lit(0)).orderBy("step")),
    )
    metrics = cumulative.selectExpr(
        "coalesce(sum(ups + others), 0) AS examples",
        "sum(loss) / sum(ups + others) AS log_loss",
        "sum(correct) / sum(ups + others) AS accuracy",
        "try_divide(sum(ups * (others_so_far - others / 2)), DOUBLE(sum(ups)) * sum(others)) AS area_under_roc",
    )
    return metrics.first().asDict()


def train_and_test(
    bars: DataFrame,
    trading_days: DataFrame,
    test_from: date,
    location: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on labels known before `test_from`, score from that date on, and save the model and its test metrics."""
    examples = materialize(build_examples(bars, trading_days))
    converged = fit(
        examples.where(F.col("next_date") < test_from), location, max_iterations
    )
    scored = score(examples.where(F.col("session_date") >= test_from), location)
    report_metrics(
        bars.sparkSession, location, {**evaluate(scored), "converged": converged}
    )
    return scored


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows
    )
