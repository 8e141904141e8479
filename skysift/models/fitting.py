"""Fit, save and load Spark ML pipelines."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, stddev_pop

from skysift.functions.numeric import TOLERANCE, finite
from skysift.session import run_concurrently
from skysift.storage.files import HadoopFiles
from skysift.storage.lake import Lake
from skysift.storage.scratch import materialize

# Train/test cutoff: one-off runs train on data before this time and score the rest.
HOLDOUT_FROM = "2025-03-08T00:00:00Z"


def fit_scaling(
    df: DataFrame, features: Sequence[str]
) -> tuple[Transformer, VectorAssembler]:
    """Return two stages that standardise finite or null columns and assemble a feature vector.

    Nulls are imputed with the mean. Constant or all-null features become 0.
    """
    moments = [array(avg(name), finite(stddev_pop(name))) for name in features]
    select_exprs = []
    for name, (mean, stddev) in zip(features, df.agg(*moments).first()):
        has_variance = stddev is not None and stddev > TOLERANCE
        scaled = (
            f"nvl(({name} - ({mean!r}D)) / {stddev!r}D, 0D)" if has_variance else "0D"
        )
        select_exprs.append(f"{scaled} AS {name}_scaled")
    return (
        SQLTransformer(statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"{name}_scaled" for name in features], outputCol="features"
        ),
    )


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, penalty: float
) -> PipelineModel:
    """Fit a scaler and ridge logistic regression that add the ``probability`` of a boolean label.

    Both are fitted on these examples only. If either class is absent, return a constant model
    that predicts the smoothed base rate.
    """
    total, positives = examples.agg(count("*"), count_if(label)).first()
    if positives in (0, total):
        base_rate_sql = (
            f"SELECT *, {(positives + 1) / (total + 2)!r}D AS probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=base_rate_sql)])
    scaler, assembler = fit_scaling(examples, features)
    scaled = assembler.transform(scaler.transform(examples))
    # With so few features, this solver's Newton steps need only a handful of passes over the data.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, tol=1e-3, predictionCol="probability"
    )
    model = estimator.fit(
        scaled.select("features", col(label).cast("double").alias("label"))
    )
    return PipelineModel([scaler, assembler, model])


def fit_clusters(
    df: DataFrame, features: Sequence[str], k: int, num_runs: int = 3
) -> PipelineModel:
    """Fit a scaler and k-means that add ``cluster``, ordered by ascending mean of the first feature.

    All rows are used, with duplicates merged into weighted points. A single run can converge to a
    poor local optimum, so the best of several is kept.
    """
    scaler, assembler = fit_scaling(df, features)
    scaled_cols = assembler.getInputCols()
    weighted_points = (
        scaler.transform(df).groupBy(*scaled_cols).agg(count("*").alias("weight"))
    )
    points = assembler.transform(materialize(weighted_points, "weighted-points"))
    # Spark's k-means fails when it has fewer distinct points than clusters.
    k = min(k, points.count())

    def get_ranking_key(model: KMeansModel) -> tuple[int, float]:
        return (
            k - sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        )

    if k < 2:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS cluster FROM __THIS__")]
        )
    make_estimator = partial(
        KMeans, k=k, weightCol="weight", initSteps=3, maxIter=300, tol=1e-3
    )
    runs = [partial(make_estimator(seed=seed).fit, points) for seed in range(num_runs)]
    best_model = min(run_concurrently(df.sparkSession, *runs), key=get_ranking_key)
    mean = F.sum(col(scaled_cols[0]) * col("weight")) / F.sum("weight")
    means = dict(best_model.transform(points).groupBy("prediction").agg(mean).collect())
    sorted_ids = ", ".join(map(str, sorted(means, key=means.get)))
    cluster_expr = f"int(array_position(array({sorted_ids}), prediction)) - 1"
    relabeller = SQLTransformer(
        statement=f"SELECT *, {cluster_expr} AS cluster FROM __THIS__"
    )
    return PipelineModel([scaler, assembler, best_model, relabeller])


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, lake: Lake, name: str
) -> DataFrame:
    """Cluster the rows, save the model under ``name`` and add ``cluster`` using the saved model."""
    save_model(fit_clusters(df, features, k), lake, name)
    return load_model(lake, name).transform(df).select(*df.columns, "cluster")


def save_model(model: PipelineModel, lake: Lake, name: str) -> None:
    """Save the model as a new version of ``name``, retaining earlier versions."""
    version_dir = f"{lake.model(name)}/v{len(_list_saved_versions(lake, name)):06d}-{uuid.uuid4().hex[:12]}"
    model.save(version_dir)
    HadoopFiles(lake.spark).write_text(f"{version_dir}/_SUCCESS", "")


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest fully written version of the named model."""
    version_dirs = _list_saved_versions(lake, name)
    if not version_dirs:
        raise FileNotFoundError(f"no model is saved in {lake.model(name)}")
    return PipelineModel.load(version_dirs[-1])


def _list_saved_versions(lake: Lake, name: str) -> list[str]:
    markers = HadoopFiles(lake.spark).glob(f"{lake.model(name)}/v*/_SUCCESS")
    return [marker.rpartition("/")[0] for marker in markers]
