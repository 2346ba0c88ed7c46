"""Tip regression on yellow trips with Spark MLlib.

Features: passenger count, distance, fare and tolls (numeric: missing values
get the training mean, then standardised) and pickup zone, dropoff zone and
payment type (categorical: one indicator per value seen in training, a
missing value being a value of its own, unseen values contributing
nothing). Label: tip amount.

The split into training and evaluation rows hashes each row's contents with
a seed, so it depends neither on partitioning nor on reruns. The fitted
pipeline is saved and reloaded by the scoring jobs; every statistic is one
distributed aggregate.
"""

from __future__ import annotations

import logging
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import storage
from cabflow.session import _package_digest, configure
from cabflow.sources import tables

log = logging.getLogger(__name__)

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
FEATURES = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
            "tolls_amount"]
LABEL = "tip_amount"
FEATURE_TABLE_COLUMNS = FEATURES + [LABEL]

# Stand-in category for a missing categorical value, so it gets an indicator.
MISSING_CATEGORY = "__missing__"
SPLIT_SEED = 42


# ---------------------------------------------------------------- features and split

def build_feature_table(yellow: DataFrame) -> DataFrame:
    """Rows with a non-zero fare; ids and payment type as decimal text."""
    return yellow.filter(F.col("fare_amount") != 0).select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        "trip_distance",
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("string").alias("payment_type"),
        "fare_amount",
        "tolls_amount",
        "tip_amount",
    )


def ml_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tip-model feature table, stored as table ``tip_features``."""
    configure(spark)
    return storage.store_table(build_feature_table(tables.yellow_trips(spark, data_dir)), spark, data_dir,
                               "tip_features")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows, built lazily from the trips (no stored copy needed)."""
    configure(spark)
    return build_feature_table(tables.yellow_trips(spark, data_dir))


def unit_hash(cols: list[str], seed: int = SPLIT_SEED) -> F.Column:
    """A number in [0, 1) from a seeded hash of the row's values."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def eval_fraction(n: int) -> float:
    """Automatic hold-out: none below 500 rows, 20% up to 50,000, then 10,000 rows."""
    if n < 500:
        return 0.0
    if n <= 50_000:
        return 0.2
    return 10_000 / n


def split_rows(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Rows with a label, each marked 'train' or 'eval' by a seeded hash."""
    labelled = features.filter(F.col(LABEL).isNotNull())
    n = labelled.count()
    frac = eval_fraction(n)
    u = unit_hash(FEATURE_TABLE_COLUMNS, seed)
    if not frac:
        return labelled.withColumn("split", F.lit("train"))
    if n <= 50_000:  # few enough for chance to matter and for the percentile to be exact
        held_out = u <= labelled.agg(F.percentile_approx(u, frac, 100_000)).first()[0]
    else:
        held_out = u < frac
    return labelled.withColumn("split", F.when(held_out, F.lit("eval")).otherwise(F.lit("train")))


def ml_data_split(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return split_rows(_features(spark, data_dir))


# ---------------------------------------------------------------- model

def feature_pipeline() -> Pipeline:
    """Impute and standardise numerics; index and one-hot encode categoricals; assemble."""
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"coalesce({c}, '{MISSING_CATEGORY}') AS {c}_cat" for c in CATEGORICAL) + " FROM __THIS__")
    imputer = Imputer(strategy="mean", inputCols=NUMERIC, outputCols=[f"{c}_imp" for c in NUMERIC])
    num_vec = VectorAssembler(inputCols=[f"{c}_imp" for c in NUMERIC], outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric_std", withMean=True, withStd=True)
    # Seen labels get indices 0..k-1 by descending frequency, unseen ones k.
    indexer = StringIndexer(inputCols=[f"{c}_cat" for c in CATEGORICAL], outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    # dropLast removes the unseen slot, so an unseen value is an all-zero block.
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            dropLast=True)
    assembler = VectorAssembler(inputCols=["numeric_std"] + [f"{c}_vec" for c in CATEGORICAL], outputCol="all_features")
    return Pipeline(stages=[fill, imputer, num_vec, scaler, indexer, encoder, assembler])


def category_sizes(prepared: PipelineModel) -> list[int]:
    """Number of seen values of each categorical input, in CATEGORICAL order."""
    indexer = next(s for s in prepared.stages if s.__class__.__name__ == "StringIndexerModel")
    return [len(labels) for labels in indexer.labelsArray]


def reference_slicer(prepared: PipelineModel) -> VectorSlicer:
    """Drop each categorical's most frequent value (its reference level).

    With an intercept, one indicator per seen value is linearly dependent;
    dropping one per input leaves a full-rank design with the same fit, so
    the exact one-pass normal-equation solver applies.
    """
    keep = list(range(len(NUMERIC)))
    start = len(NUMERIC)
    for size in category_sizes(prepared):
        keep += list(range(start + 1, start + size))
        start += size
    return VectorSlicer(inputCol="all_features", outputCol="features", indices=keep)


def fit_features(train: DataFrame) -> PipelineModel:
    """Fit everything before the regression; the model adds column ``features``."""
    prepared = feature_pipeline().fit(train)
    return PipelineModel(stages=[*prepared.stages, reference_slicer(prepared)])


def regression(reg_param: float = 0.0, elastic_net: float = 0.0) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="predicted_tip_amount",
                            regParam=reg_param, elasticNetParam=elastic_net, standardization=False, solver="normal")


def fit_pipeline(train: DataFrame) -> PipelineModel:
    """Fit features and the regression; returns one pipeline model for scoring."""
    features = fit_features(train)
    return PipelineModel(stages=[*features.stages, regression().fit(features.transform(train))])


def model_path(spark: SparkSession, data_dir: str) -> str:
    import os

    import cabflow

    digest = _package_digest(os.path.dirname(os.path.abspath(cabflow.__file__)))
    version = storage.source_version(spark, tables.table_path(data_dir, "yellow_trips"))
    return f"{storage.dataset_root(spark, data_dir)}/models/tip_linear-{digest}-{version}"


def fit_tip_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit on the 'train' rows and save the pipeline under the dataset's model folder."""
    train = split_rows(_features(spark, data_dir)).filter(F.col("split") == "train").drop("split").persist()
    model = fit_pipeline(train)
    train.unpersist()
    model.write().overwrite().save(model_path(spark, data_dir))
    return model


def load_tip_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model of the present trips, fitted first if there is none."""
    path = model_path(spark, data_dir)
    return PipelineModel.load(path) if storage.exists(spark, f"{path}/metadata/_SUCCESS") else fit_tip_model(spark, data_dir)


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(rows).select(*keep, "predicted_tip_amount")


def ml_train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tip model, save it, and report its training fit."""
    configure(spark)
    model = fit_tip_model(spark, data_dir)
    train = split_rows(_features(spark, data_dir)).filter(F.col("split") == "train")
    scored = model.transform(train)
    resid = F.col(LABEL) - F.col("predicted_tip_amount")
    return scored.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.avg(resid * resid).alias("train_mean_squared_error"),
        (F.lit(1.0) - F.sum(resid * resid) / (F.count(F.lit(1)) * F.var_pop(LABEL))).alias("train_r2"),
    )


def ml_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with the fitted model's predicted tip."""
    configure(spark)
    model = load_tip_model(spark, data_dir)
    return predict(model, _features(spark, data_dir), FEATURE_TABLE_COLUMNS)


def evaluate(scored: DataFrame, label: str = LABEL, prediction: str = "predicted_tip_amount") -> DataFrame:
    """Regression metrics in one aggregate (the median over the bounded hold-out)."""
    y, p = F.col(label), F.col(prediction)
    err = y - p
    log_err = F.when(y >= 0, F.log1p(F.greatest(p, F.lit(0.0))) - F.log1p(y))
    return scored.agg(
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.avg(log_err * log_err).alias("mean_squared_log_error"),
        F.median(F.abs(err)).alias("median_absolute_error"),
        (F.lit(1.0) - F.sum(err * err) / (F.count(F.lit(1)) * F.var_pop(y))).alias("r2_score"),
        (F.lit(1.0) - F.var_pop(err) / F.var_pop(y)).alias("explained_variance"),
    )


def ml_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the tip model on the held-out 'eval' rows."""
    configure(spark)
    model = load_tip_model(spark, data_dir)
    held_out = split_rows(_features(spark, data_dir)).filter(F.col("split") == "eval").drop("split")
    return evaluate(model.transform(held_out))


# ---------------------------------------------------------------- feature info

def feature_info(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per input: min, max, mean, median, stddev, category count, null count."""
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.percentile_approx(x, 0.5, accuracy).cast("double").alias(f"{c}__median"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.count_if(x.isNull()).alias(f"{c}__nulls")]
    for c in CATEGORICAL:
        aggs += [F.count_distinct(c).alias(f"{c}__cats"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    one = features.agg(*aggs)
    null_d = F.lit(None).cast("double")
    rows = [F.struct(F.lit(c).alias("input"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__median").alias("median"),
                     F.col(f"{c}__stddev").alias("stddev"), F.lit(None).cast("bigint").alias("category_count"),
                     F.col(f"{c}__nulls").cast("bigint").alias("null_count")) for c in NUMERIC]
    rows += [F.struct(F.lit(c).alias("input"), null_d.alias("min"), null_d.alias("max"), null_d.alias("mean"),
                      null_d.alias("median"), null_d.alias("stddev"),
                      F.col(f"{c}__cats").cast("bigint").alias("category_count"),
                      F.col(f"{c}__nulls").cast("bigint").alias("null_count")) for c in CATEGORICAL]
    return one.select(F.inline(F.array(*rows)))


def ml_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return feature_info(_features(spark, data_dir))


# ---------------------------------------------------------------- attribution

def _slot_ranges(model: PipelineModel) -> list[tuple[str, int, int]]:
    """(source feature, first slot, slot count) of the model's feature vector."""
    ranges = [(c, i, 1) for i, c in enumerate(NUMERIC)]
    start = len(NUMERIC)
    for c, size in zip(CATEGORICAL, category_sizes(model)):
        ranges.append((c, start, size - 1))
        start += size - 1
    return ranges


def explain_predictions(model: PipelineModel, rows: DataFrame, train: DataFrame, top_k: int = 3) -> DataFrame:
    """Predictions plus the ``top_k`` source features with the largest |attribution|.

    Attribution of a source feature = weight x (value - training mean),
    summed over that feature's slots. For a one-hot input only the row's own
    slot is non-zero, so its part is one coefficient looked up by the
    category index. Weights and slot means (one vector aggregate over the
    training rows) are model parameters of bounded size.
    """
    coef = model.stages[-1].coefficients.toArray().tolist()
    means = (model.transform(train).select(Summarizer.mean(F.col("features")).alias("m")).first().m.toArray().tolist())
    scored = model.transform(rows)
    z = vector_to_array("numeric_std")
    attributions = []
    for j, name in enumerate(NUMERIC):
        attributions.append(F.struct(F.lit(name).alias("feature"),
                                     (F.lit(coef[j]) * (z[j] - F.lit(means[j]))).alias("attribution")))
    for name, start, size in _slot_ranges(model)[len(NUMERIC):]:
        w = coef[start:start + size]
        baseline = sum(wi * mi for wi, mi in zip(w, means[start:start + size]))
        idx = F.col(f"{name}_idx").cast("int")
        # Index 0 is the reference level and index size+1 an unseen value: no slot of their own.
        own = F.when((idx >= 1) & (idx <= size), F.get(F.array(*[F.lit(float(x)) for x in w]), idx - 1))
        attributions.append(F.struct(F.lit(name).alias("feature"),
                                     (F.coalesce(own, F.lit(0.0)) - F.lit(baseline)).alias("attribution")))
    ranked = F.array_sort(
        F.array(*attributions),
        lambda l, r: F.when(F.abs(l["attribution"]) > F.abs(r["attribution"]), -1)
        .when(F.abs(l["attribution"]) < F.abs(r["attribution"]), 1).otherwise(0),
    )
    return scored.select(*FEATURE_TABLE_COLUMNS, "predicted_tip_amount",
                         F.slice(ranked, 1, top_k).alias("top_feature_attributions"))


def ml_explain_predict(spark: SparkSession, data_dir: str, top_k: int = 3) -> DataFrame:
    """Predicted tips with the three features that moved each prediction most."""
    configure(spark)
    model = load_tip_model(spark, data_dir)
    features = _features(spark, data_dir)
    train = split_rows(features).filter(F.col("split") == "train")
    return explain_predictions(model, features, train, top_k)


# ---------------------------------------------------------------- tuning

# Regularisation of the first five trials: L1 strengths spread over [0, 20],
# L2 strengths from {0, 0.1, 1, 10}.
TRIAL_GRID = [(0.0, 0.0), (0.01, 0.1), (0.1, 1.0), (1.0, 0.0), (20.0, 10.0)]


def trial_params(trials: int = 5, seed: int = SPLIT_SEED, l1_range: tuple[float, float] = (0.0, 20.0),
                 l2_candidates: tuple[float, ...] = (0.0, 0.1, 1.0, 10.0)) -> list[tuple[float, float]]:
    """(l1, l2) per trial: the fixed spread first, then seeded random draws."""
    rng = random.Random(seed)
    params = list(TRIAL_GRID[:trials])
    while len(params) < trials:
        params.append((round(rng.uniform(*l1_range), 6), rng.choice(l2_candidates)))
    return params


def elastic_net_params(l1: float, l2: float) -> tuple[float, float]:
    """Spark's (regParam, elasticNetParam) for L1 and L2 strengths."""
    total = l1 + l2
    return total, (l1 / total if total > 0 else 0.0)


def ml_tune(spark: SparkSession, data_dir: str, trials: int = 5, parallelism: int = 2) -> DataFrame:
    """Tune the regularisation over ``trials`` trials, ``parallelism`` at a time.

    Labelled rows are split 80/10/10 by a seeded hash into train, eval and
    test. The features are fitted once. Each trial fits a regression on train
    and is scored by mean squared error on eval; the best is marked, and its test loss is recorded in table
    ``tip_tuning``.
    """
    configure(spark)
    labelled = _features(spark, data_dir).filter(F.col(LABEL).isNotNull())
    u = unit_hash(FEATURE_TABLE_COLUMNS, SPLIT_SEED + 1)
    parts = labelled.withColumn("_part", F.when(u < 0.8, "train").when(u < 0.9, "eval").otherwise("test"))
    features = fit_features(parts.filter("_part = 'train'"))
    ready = features.transform(parts).select("_part", "features", LABEL).persist()
    train, evaluation, test = (ready.filter(F.col("_part") == part) for part in ("train", "eval", "test"))
    params = trial_params(trials)

    def mse(model: LinearRegressionModel, rows: DataFrame) -> float:
        e = F.col(LABEL) - F.col("predicted_tip_amount")
        return float(model.transform(rows).agg(F.avg(e * e)).first()[0])

    def run(i_l1_l2):
        i, (l1, l2) = i_l1_l2
        model = regression(*elastic_net_params(l1, l2)).fit(train)
        return i, l1, l2, mse(model, evaluation), model

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, enumerate(params, start=1)))
    best = min(results, key=lambda r: (r[3], r[0]))
    test_loss = mse(best[4], test)
    ready.unpersist()
    log.info("best trial %s, eval loss %.6f, test loss %.6f", best[0], best[3], test_loss)
    schema = T.StructType([
        T.StructField("trial_id", T.IntegerType()), T.StructField("l1_reg", T.DoubleType()),
        T.StructField("l2_reg", T.DoubleType()), T.StructField("eval_loss", T.DoubleType()),
        T.StructField("is_optimal", T.BooleanType()), T.StructField("test_loss", T.DoubleType()),
    ])
    rows = [(i, float(l1), float(l2), loss, i == best[0], test_loss if i == best[0] else None)
            for i, l1, l2, loss, _ in results]
    report = storage.store_table(spark.createDataFrame(rows, schema).coalesce(1), spark, data_dir, "tip_tuning")
    return report.select("trial_id", "l1_reg", "l2_reg", "eval_loss", "is_optimal")


# ---------------------------------------------------------------- export and score

INSTANCE_SCHEMA = T.StructType([
    T.StructField("passenger_count", T.LongType()), T.StructField("trip_distance", T.DoubleType()),
    T.StructField("PULocationID", T.StringType()), T.StructField("DOLocationID", T.StringType()),
    T.StructField("payment_type", T.StringType()), T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
])


def ml_export_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fitted model, reload the copy, and score JSON-encoded instances with it."""
    configure(spark)
    model = load_tip_model(spark, data_dir)
    export = f"{storage.dataset_root(spark, data_dir)}/export/tip_linear"
    model.write().overwrite().save(export)
    exported = PipelineModel.load(export)
    instances = _features(spark, data_dir).select(F.to_json(F.struct(*FEATURES)).alias("instance"))
    decoded = instances.select(F.from_json("instance", INSTANCE_SCHEMA).alias("i")).select("i.*")
    return predict(exported, decoded, FEATURES)
