"""Shared modelling utilities: feature vectors, the training cutoff and evaluation metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull

from pulseloom.functions.times import DAY, period_index, period_start
from pulseloom.sinks.console import show_figures

SEED = 7


@dataclass(frozen=True)
class Predictions:
    """Model predictions and their evaluation metrics on held-out data."""

    rows: DataFrame
    quality: Mapping[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Print the evaluation metrics and return the predictions."""
        show_figures(model_name, self.quality)
        return self.rows


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector, filling nulls with 0."""
    columns = (
        col(feature) if isinstance(feature, str) else feature for feature in features
    )
    return array_to_vector(
        array(*(zeroifnull(column.cast("double")) for column in columns))
    )


def fit_without_summary(classifier: Estimator, train_df: DataFrame) -> Model:
    """Fit a model and drop its training summary so that it can be sent to the executors.

    The summary references the session, which cannot be serialised once any job has observed
    metrics.
    """
    model = classifier.fit(train_df)
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model


def last_landing_day(readings: DataFrame) -> Column:
    """Return the start of the latest ingestion day (UTC), which is held out for testing."""
    day = readings.agg(period_index(F.max("landed_at"), DAY)).first()[0]
    return period_start(lit(day).cast("bigint"), DAY)
