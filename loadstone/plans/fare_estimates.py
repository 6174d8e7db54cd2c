"""What a trip usually costs, learned from the trips of one year.

Trips of about the same distance, duration and rate code form a cell. The cells'
median fares are gathered in one pass over the trips, and a linear model is
fitted to them. There are at most ``MOST_MILES * 10 * MOST_MINUTES`` cells a
rate code, however many trips there are, and neither a mistyped fare nor a
meter left running moves a median far.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.sources import trips as T
from loadstone.sources.tables import read_table

# Longer distances and durations are nearly always errors and count as these.
MOST_MILES, MOST_MINUTES = 60, 180


def measured(rows: DataFrame, service: T.Service) -> DataFrame:
    """Trips whose fare, distance and times are known, refunds left out, with
    ``miles``, ``minutes`` and ``rate``."""
    def within(value, most):
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), value))

    seconds = F.timestamp_diff("SECOND", F.col(service.pickup), F.col(service.dropoff))
    return rows.where("fare_amount >= 0 and not isnan(fare_amount)").select(
        "*", within(F.col("trip_distance"), MOST_MILES).alias("miles"), within(seconds / 60, MOST_MINUTES).alias("minutes"),
        F.coalesce(F.col("RatecodeID").cast("string"), F.lit("unknown")).alias("rate")).where(
        F.col("trip_distance").isNotNull() & seconds.isNotNull())


def learn_fares(trips: DataFrame) -> PipelineModel:
    """A model of the fare, from trips as :func:`measured` gives them. Raises
    ``ValueError`` if there are none."""
    cells = trips.groupBy(F.round("miles", 1).alias("miles"), F.round("minutes").alias("minutes"), "rate").agg(
        F.percentile_approx("fare_amount", 0.5, 100).alias("fare"), F.count(F.lit(1)).cast("double").alias("trips"))
    cells = workspace.stored(cells, "fare_cells")
    if cells.isEmpty():
        raise ValueError("no trips to learn fares from")
    # Cells of few trips can still hold a wrong fare, so large errors count linearly. The slight
    # penalty keeps what rate codes have in common out of their coefficients, so that a code
    # never met before is estimated like the others.
    return Pipeline(stages=[
        RFormula(formula="fare ~ miles + minutes + rate", handleInvalid="keep"),
        LinearRegression(loss="huber", weightCol="trips", predictionCol="expected_fare",
                         regParam=0.001)]).fit(cells)


def expected_fares(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """``trips`` with ``expected_fare``. Only distance, times and rate code count."""
    return model.transform(trips).drop("features")


def estimate_fares(spark: SparkSession, tables_dir: str, learned: str = "2019", estimated: str = "2020") -> DataFrame:
    """Usual fares of one year's yellow trips, by a model of an earlier year's.

    The model is stored and read back, as later months would use it."""
    trips = measured(read_table(spark, tables_dir, "yellow_trips"), T.YELLOW)
    year = F.substring(T.file_month(F.col("filename")), 1, 4)
    folder = workspace.run_folder(spark, "fare_model")
    learn_fares(trips.where(year == learned)).save(folder)
    return expected_fares(trips.where(year == estimated), PipelineModel.load(folder)).select(
        "filename", "line_no", "fare_amount", "expected_fare")
