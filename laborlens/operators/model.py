"""Model steps: median imputation, category encoding, feature assembly,
boosted-tree fitting, scoring and evaluation (Spark MLlib throughout)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.operators.boosting import fit_on_needed_columns

# Boosted-tree settings of the study's model.
GBT_PARAMS = {"maxIter": 15, "maxDepth": 5, "stepSize": 0.1, "lossType": "squared",
              "maxBins": 32, "seed": 42}

# Published scores of the study's comparison run and its targets.
BASELINE_R2 = 0.9181
BASELINE_MAE = 0.3884
TARGET_R2 = 0.85
TARGET_MAE = 0.005

CATEGORY_COLUMNS = ("state_fips", "occ_code")


class MissingFeatureError(ValueError):
    """A feature column has no value at all, so no median can fill it."""


def median_fills(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row per column: ``column_name``, ``fill_value`` (approximate
    median of its non-NULL values, NULL when it has none) and ``filled``
    (its NULL count).  All columns are measured in one pass."""
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"{c}__m"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__z"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"{c}__m").cast("double").alias("fill_value"),
                        F.col(f"{c}__z").cast("long").alias("filled"))
               for c in columns]
    return wide.select(F.inline(F.array(*entries)))


def impute_medians(df: DataFrame, columns: Sequence[str],
                   fills: DataFrame | None = None) -> DataFrame:
    """Replace NULLs of ``columns`` by their whole-table medians.

    The medians form one small row that is read to the driver and applied as
    literals.  A column without any value raises ``MissingFeatureError``
    naming it, instead of failing later at feature assembly.
    """
    fills = median_fills(df, columns) if fills is None else fills
    values = {r["column_name"]: r["fill_value"] for r in fills.collect()}
    empty = [c for c in columns if values.get(c) is None]
    if empty:
        raise MissingFeatureError(f"feature column(s) without any value: {', '.join(empty)}")
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(values[c])).alias(c) if c in values else F.col(c)
        for c in df.columns])


def category_index(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Index of each category value by falling frequency (ties by value).

    Rows: ``column_name``, ``value``, ``rows``, ``idx`` (0..k-1) and ``width``
    (k).  NULL and unseen values take index k and encode as all zeros.  The
    ranking window runs over the distinct values of one column, whose number
    is the vocabulary an encoder must hold anyway.
    """
    parts = []
    for c in columns:
        parts.append(df.filter(F.col(c).isNotNull())
                     .groupBy(F.col(c).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("column_name", F.lit(c)))
    freq = parts[0]
    for p in parts[1:]:
        freq = freq.unionByName(p)
    by_col = Window.partitionBy("column_name")
    ranked = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return freq.select(
        "column_name", "value", "rows",
        (F.row_number().over(ranked) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(by_col).cast("int").alias("width"))


def feature_stages(numeric: Sequence[str], categories: Sequence[str] = CATEGORY_COLUMNS,
                   output: str = "features") -> list:
    """Indexers (falling frequency, NULL and unseen kept), one-hot encoders
    (the extra index encodes as all zeros) and the assembler."""
    stages = []
    encoded = []
    for c in categories:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx",
                                    stringOrderType="frequencyDesc", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", dropLast=True))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded, outputCol=output,
                                  handleInvalid="error"))
    return stages


def assemble_features(df: DataFrame, numeric: Sequence[str],
                      categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Fit the encoders on ``df`` and return it with a ``features`` vector."""
    model = Pipeline(stages=feature_stages(numeric, categories)).fit(df)
    return model.transform(df)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by a plain ``array<double>``."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def fit_gbt(train: DataFrame, numeric: Sequence[str],
            categories: Sequence[str] = CATEGORY_COLUMNS, label: str = "label",
            params: dict | None = None) -> PipelineModel:
    """Fit encoders and boosted regression trees on the training rows.

    Every category value has a column, but the trees keep only those they need in memory.
    """
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       **(params or GBT_PARAMS))
    encoders = Pipeline(stages=feature_stages(numeric, categories, "encoded")).fit(train)
    widths = {stage.getOutputCol(): len(stage.labels) for stage in encoders.stages if isinstance(stage, StringIndexerModel)}
    return fit_on_needed_columns(gbt, encoders, "encoded", train, len(numeric), widths)


def score(model: PipelineModel, df: DataFrame, label: str = "label") -> DataFrame:
    """Predictions and residuals (label minus prediction) for every row."""
    out = model.transform(df)
    return out.withColumn("residual", F.col(label) - F.col("prediction"))


def regression_metrics(pred: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``r2`` (NULL when all labels are equal) and ``mae``.

    The total sum of squares is ``n * var_pop(label)``, so one pass suffices.
    """
    err = F.col(label) - F.col(prediction)
    m = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                 (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("sst"),
                 F.avg(F.abs(err)).alias("mae"))
    return m.select("n",
                    (F.lit(1.0) - F.try_divide(F.col("sse"), F.when(F.col("sst") > 0, F.col("sst"))))
                    .alias("r2"),
                    "mae")


def compare_to_baseline(metrics: DataFrame, baseline_r2: float = BASELINE_R2,
                        baseline_mae: float = BASELINE_MAE, target_r2: float = TARGET_R2,
                        target_mae: float = TARGET_MAE) -> DataFrame:
    """Score changes against the baseline run and the target check."""
    r2, mae = F.col("r2"), F.col("mae")
    meets = F.coalesce((r2 >= target_r2) & (mae <= target_mae), F.lit(False))
    return metrics.select(
        r2.alias("r2"), mae.alias("mae"),
        F.lit(baseline_r2).alias("baseline_r2"), F.lit(baseline_mae).alias("baseline_mae"),
        (r2 - F.lit(baseline_r2)).alias("r2_change"),
        (mae - F.lit(baseline_mae)).alias("mae_change"),
        F.when(mae < baseline_mae, (F.lit(baseline_mae) - mae) / F.lit(baseline_mae) * 100.0)
        .alias("mae_gain_pct"),
        meets.alias("meets_targets"))
