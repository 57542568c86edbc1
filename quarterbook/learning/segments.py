"""Cluster insurers by the size, volatility and growth of their expenses."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import compute_insurer_quarter_totals
from quarterbook.session import checkpoint_observed
from quarterbook.sources.tables import read_table

FEATURE_COLUMNS = ("log_size", "log_volatility", "log_growth")
# Standard deviations up to this value are floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-12


def expense_traits(expenses: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Compute the mean, standard deviation and slope of each insurer's positive quarterly totals in log space."""
    return (
        compute_insurer_quarter_totals(expenses)
        .filter("total_amount > 0")
        .groupBy("registry_id")
        .agg(
            F.expr("count(*) AS quarters"),
            F.expr("avg(ln(total_amount)) AS log_size"),
            F.expr("stddev_pop(ln(total_amount)) AS log_volatility"),
            F.expr("regr_slope(ln(total_amount), quarter_index) AS log_growth"),
        )
        .filter(F.col("quarters") >= min_quarters)
        .drop("quarters")
    )


def segment_insurers(
    expenses: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Cluster the standardised features with k-means, keeping the lowest-cost model of several seeded runs."""
    features, stats = checkpoint_observed(
        expense_traits(expenses),
        insurers=F.count("*"),
        **{
            feature: F.expr(f"array(avg({feature}), stddev_pop({feature}))")
            for feature in FEATURE_COLUMNS
        },
    )
    if stats.pop("insurers") < 2:
        return features.withColumn("segment_no", F.lit(1))

    z_scores = [
        (F.col(feature) - mean) / stddev if stddev > _EPSILON else F.lit(0.0)
        for feature, (mean, stddev) in stats.items()
    ]
    scaled = features.withColumn("features", array_to_vector(F.array(*z_scores)))
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(scaled)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).selectExpr(
        *features.columns, "prediction + 1 AS segment_no"
    )


def run_segment_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster insurers into four segments of similar size, volatility and growth.

    Segments are peer groups based on behaviour rather than legal form. Segment numbers are unordered labels.
    """
    return segment_insurers(read_table(spark, data_dir, "expenses"))
