"""HAR-style linear regression (after Corsi 2009) that forecasts next week's volatility from several lookback windows."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.analytics.closes import compute_daily_returns
from barloom.models.saved import model_path, report_metrics, save_model
from barloom.operators.moving import moving_means
from barloom.operators.series import Series
from barloom.sources.scratch import materialize

# Length of the lookback and forecast windows, in trading days.
HORIZON = 7

# Features use only data available at the day's close. A window longer than the history falls back to all history to date.
FEATURES = {
    "past_rms": "sqrt(square_7)",
    "past_mean_size": "size_7",
    "last_size": "size",
    "rms_21": "sqrt(coalesce(square_21, square_all))",
    "rms_63": "sqrt(coalesce(square_63, square_all))",
    "rms_all": "sqrt(square_all)",
}


def build_examples(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Build `FEATURES` and the `realised_rms` label for each symbol and day.

    A day needs returns on all `HORIZON` trading days up to and including it, and on the `HORIZON` days after it.
    """
    returns = compute_daily_returns(bars, trading_days).selectExpr(
        "*", "daily_return * daily_return AS square", "abs(daily_return) AS size"
    )
    series = Series.whole(returns, ["symbol"], ["session"])
    window = series.window
    series = series.with_columns(
        square_all=F.avg("square").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        span=F.lead("session", HORIZON).over(window)
        - F.lag("session", HORIZON - 1).over(window),
        last_date=F.lead("session_date", HORIZON).over(window),
    )
    mean_specs = {
        "square_7": ("square", HORIZON),
        "square_21": ("square", 21),
        "square_63": ("square", 63),
        "size_7": ("size", HORIZON),
    }
    daily = moving_means(series, mean_specs).with_columns(
        realised_rms=F.sqrt(F.lead("square_7", HORIZON).over(window))
    )
    return (
        daily.to_frame()
        .where(F.col("span") == 2 * HORIZON - 1)
        .selectExpr(
            "symbol",
            "session_date",
            "last_date",
            "realised_rms",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )


def fit(training: DataFrame, location: str) -> None:
    """Fit and save the model. An empty training set saves the naive baseline, which predicts last week's volatility.

    The normal equation solver needs only one pass; light regularisation keeps the system non-singular.
    """
    regression = LinearRegression(
        labelCol="realised_rms", solver="normal", regParam=1e-5
    )
    save_model(
        training.sparkSession,
        location,
        None if training.isEmpty() else regression.fit(_assemble_features(training)),
    )


def score(rows: DataFrame, location: str) -> DataFrame:
    """Compute the `forecast` for each example using the saved model."""
    forecast = F.col("past_rms")
    if path := model_path(rows.sparkSession, location):
        rows = LinearRegressionModel.load(path).transform(_assemble_features(rows))
        forecast = F.expr("greatest(prediction, 0)")
    return rows.select(
        "symbol", "session_date", "past_rms", "realised_rms", forecast.alias("forecast")
    )


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute the mean squared error of the forecast and of the naive baseline (last week's volatility)."""
    metrics = scored.selectExpr(
        "count(*) AS examples",
        "avg(pow(forecast - realised_rms, 2)) AS mean_squared_error",
        "avg(pow(past_rms - realised_rms, 2)) AS naive_mean_squared_error",
    )
    return metrics.first().asDict()


def train_and_test(
    bars: DataFrame, trading_days: DataFrame, test_from: date, location: str
) -> DataFrame:
    """Train on labels known before `test_from`, score from that date on, and save the model and its test metrics."""
    examples = materialize(build_examples(bars, trading_days))
    fit(examples.where(F.col("last_date") < test_from), location)
    scored = score(examples.where(F.col("session_date") >= test_from), location)
    report_metrics(bars.sparkSession, location, evaluate(scored))
    return scored


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows
    )
