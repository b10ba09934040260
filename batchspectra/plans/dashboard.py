"""Dashboard queries: the joined view, accuracy, distributions and batch trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.operators import accuracy, bootstrap, lab_sampling, trends
from batchspectra.operators.relational import latest_per_id
from batchspectra.operators.serving import (
    feature_query,
    build_feature_rows,
    get_scored_pairs,
)
from batchspectra.schemas import MEASURED, PREDICTED
from batchspectra.sources.named_tables import quote_identifier
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.warehouse import TABLE_NAMES


def feature_view(
    spark: SparkSession, data_dir: str, name: str = "feature_view"
) -> DataFrame:
    """Join the three serving tables, one row per id, in a non-materialized temporary view."""
    tables = (
        quote_identifier("parquet", f"{data_dir}/{table_name}.parquet")
        for table_name in TABLE_NAMES.values()
    )
    query = feature_query(*tables)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {query}")
    # Query the tables directly because another thread may replace the view at any time.
    return spark.sql(query)


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample's latest prediction to its latest lab value."""
    snapshot = Snapshot(spark, data_dir)
    actual = latest_per_id(snapshot.samples()).select(
        "id", F.col(MEASURED).alias("actual")
    )
    predictions = latest_per_id(snapshot.predictions(), "scored_ts")
    return predictions.select("id", F.col(PREDICTED).alias("predicted")).join(
        actual, "id"
    )


def overall_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the latest predictions using only the predictions table."""
    pairs = get_scored_pairs(
        latest_per_id(Snapshot(spark, data_dir).predictions(), "scored_ts")
    )
    return pairs.selectExpr("count(*) AS n", "sqrt(avg(error * error)) AS rmse")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error metrics against lab values, per batch and overall."""
    return accuracy.accuracy_by_batch(_load_scored_pairs(spark, data_dir))


def accuracy_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for every combination of faults and control modes."""
    return accuracy.accuracy_by_condition(_load_scored_pairs(spark, data_dir))


def bootstrap_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for overall error metrics by resampling whole batches."""
    return bootstrap.bootstrap_accuracy(_load_scored_pairs(spark, data_dir))


def concentration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of measured and predicted concentrations."""
    return accuracy.concentration_histogram(_load_scored_pairs(spark, data_dir))


def parity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin predicted versus measured concentrations into a 2D density grid."""
    return accuracy.parity_grid(_load_scored_pairs(spark, data_dir))


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quantiles of measured, predicted and absolute error, per batch and overall."""
    return accuracy.concentration_quantiles(_load_scored_pairs(spark, data_dir))


def distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS distance between predictions and lab values, per batch and overall."""
    snapshot = Snapshot(spark, data_dir)
    values = (
        snapshot.samples()
        .select(MEASURED)
        .union(snapshot.predictions().select(PREDICTED))
    )
    return accuracy.compute_ks_distance(
        _load_scored_pairs(spark, data_dir), like=values.toDF("value")
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's five predictions with the largest absolute error, with fault flags."""
    return accuracy.worst_predictions(_load_scored_pairs(spark, data_dir))


def recalibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a slope and intercept correction per batch, and report RMSE before and after."""
    return accuracy.recalibrate(_load_scored_pairs(spark, data_dir))


def rolling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prediction, bias and RMSE over a trailing 25-sample window in each batch."""
    predictions = Snapshot(spark, data_dir).predictions()
    return trends.rolling_error(_load_scored_pairs(spark, data_dir), like=predictions)


def residual_cusum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow drift within each batch with a two-sided cumulative sum (CUSUM) chart."""
    predictions = Snapshot(spark, data_dir).predictions()
    return trends.residual_cusum(_load_scored_pairs(spark, data_dir), like=predictions)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per batch: duration, peak and final concentration, faults and coverage."""
    snapshot = Snapshot(spark, data_dir)
    return trends.summarize_batches(snapshot.samples(), snapshot.predictions())


def trajectory_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's concentrations with the fault-free percentile band for each stage."""
    return trends.compute_trajectory_envelope(Snapshot(spark, data_dir).samples())


def lab_sampling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lab-only, spectrum-only and corrected RMSE per batch at lower lab sampling rates."""
    return lab_sampling.backtest(_load_scored_pairs(spark, data_dir))


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return build_feature_rows(
        snapshot.samples(), snapshot.raman(), snapshot.predictions()
    )


def _load_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_scored_pairs(_load_features(spark, data_dir))
