"""Forecasting and classification data jobs: scaler, samples, splits, metrics.

The whole preparation (scale, window into samples, split) runs over each
symbol's rows inside one symbol-partitioned stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.functions.columns import binary_label as probability_rule
from marketflow.operators import evaluation, features, indicators
from marketflow.operators.returns import series_window
from marketflow.plans.backtest import CLEAN_SCORES_CTE, scores
from marketflow.plans.bars import CLEAN_BARS_CTE, CLEAN_BARS_SCHEMA, clean_closes, write_clean_bars
from marketflow.session import new_run_dir
from marketflow.sources.sinks import write_table
from marketflow.sources.tables import read_bars

LOOKBACK = 20
TEST_SHARE = 0.2
HORIZON = 5

SCALER_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])
STEPS_TYPE = T.ArrayType(T.ArrayType(T.FloatType()))
FORECAST_SAMPLES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("x", STEPS_TYPE),
    T.StructField("y", T.FloatType()),
    T.StructField("split", T.StringType()),
])
DIRECTION_SAMPLES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("x", STEPS_TYPE),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
])


def scaled_bars(bars: DataFrame) -> DataFrame:
    """Clean closes with the symbol's range and the scaled close."""
    ranged = features.with_range(bars.select("symbol", "date", "close"))
    return ranged.withColumn("scaled", features.scale_column("close"))


def forecast_frame(bars: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Split forecasting samples from clean bars, lazily (nothing written)."""
    scaled = scaled_bars(bars).withColumn("prev_close", F.lag("close").over(series_window()))
    samples = features.forecast_samples(scaled, LOOKBACK, extra=("close", "prev_close", "lo", "hi", *extra))
    return features.time_split(samples, TEST_SHARE)


def direction_frame(bars: DataFrame) -> DataFrame:
    """Direction-classifier samples from clean bars, with a gap before the test block."""
    return _direction_samples(scaled_bars(bars))


def unseen_direction_frame(bars: DataFrame) -> DataFrame:
    """The samples of :func:`direction_frame`, scaled by what was known at the end of training.

    A series' range covers its closes up to its last training sample, so the
    test period stays unseen. Series without a training sample are left out.
    """
    trained = direction_frame(bars).where(F.col("split") == "train").groupBy("symbol").agg(F.max("date").alias("trained"))
    known = bars.select("symbol", "date", "close").join(trained, "symbol")
    scaler = features.minmax_fit(known.where(F.col("date") <= F.col("trained")))
    return _direction_samples(known.drop("trained").join(scaler, "symbol").withColumn("scaled", features.scale_column("close")))


def _direction_samples(scaled: DataFrame) -> DataFrame:
    ahead = F.lead("close", HORIZON).over(series_window())
    labelled = scaled.withColumn("label", F.when(ahead.isNotNull(), (ahead > F.col("close")).cast("int")))
    samples = features.direction_samples(labelled, LOOKBACK - 1)
    return features.time_split(samples, TEST_SHARE, gap=HORIZON)


def minmax_fit(spark: SparkSession, base: str) -> DataFrame:
    return features.minmax_fit(clean_closes(spark, base))


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    return scaled_bars(clean_closes(spark, base)).select("symbol", "date", "close", "scaled")


def minmax_invert(spark: SparkSession, base: str) -> DataFrame:
    scaled = scaled_bars(clean_closes(spark, base))
    return scaled.select("symbol", "date", "scaled", features.invert_column("scaled").alias("restored"))


def sequences(spark: SparkSession, base: str) -> DataFrame:
    return forecast_frame(clean_closes(spark, base)).select("symbol", "date", "x", "y")


def time_split(spark: SparkSession, base: str) -> DataFrame:
    return forecast_frame(clean_closes(spark, base)).select("symbol", "date", "split")


def direction_label(spark: SparkSession, base: str) -> DataFrame:
    return indicators.direction_label(clean_closes(spark, base), HORIZON)


def write_forecast_samples(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Clean (with quarantine), fit the scaler, build and split samples; write all.

    The samples are built from the written clean table, so the expensive
    deduplication is not recomputed and its lineage is cut.
    """
    clean_path, quarantine_path = write_clean_bars(spark, read_bars(spark, base), out_dir)
    cleaned = spark.read.schema(CLEAN_BARS_SCHEMA).parquet(clean_path)
    scaler_path = write_table(features.minmax_fit(cleaned), f"{out_dir}/scaler")
    samples = forecast_frame(cleaned).select("symbol", "date", "x", "y", "split")
    samples_path = write_table(samples, f"{out_dir}/samples")
    return {"clean": clean_path, "quarantine": quarantine_path, "scaler": scaler_path, "samples": samples_path}


def build_forecast_samples(spark: SparkSession, base: str) -> DataFrame:
    """The regressors' preparation job; returns the written samples table."""
    paths = write_forecast_samples(spark, base, new_run_dir(spark, "forecast_samples"))
    return spark.read.schema(FORECAST_SAMPLES_SCHEMA).parquet(paths["samples"])


def build_direction_samples(spark: SparkSession, base: str) -> DataFrame:
    """The classifiers' samples job; returns the written samples table."""
    out = new_run_dir(spark, "direction_samples")
    path = write_table(direction_frame(clean_closes(spark, base)), f"{out}/samples")
    return spark.read.schema(DIRECTION_SAMPLES_SCHEMA).parquet(path)


def profile_samples(spark: SparkSession, base: str) -> DataFrame:
    return features.profile_samples(forecast_frame(clean_closes(spark, base)))


def rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE in price units of the previous-close forecast, per symbol and split."""
    frame = forecast_frame(clean_closes(spark, base))
    preds = frame.select("symbol", "split", F.col("close").alias("actual"), F.col("prev_close").alias("pred"))
    return evaluation.rmse(preds, ["symbol", "split"])


def mse_loss(spark: SparkSession, base: str) -> DataFrame:
    """MSE in scaled units of the previous-close forecast (the last input step)."""
    frame = forecast_frame(clean_closes(spark, base))
    preds = frame.select(
        "symbol",
        "split",
        F.col("y").cast("double").alias("y"),
        F.element_at(F.element_at("x", -1), 1).cast("double").alias("pred"),
    )
    return evaluation.mse(preds, ["symbol", "split"])


def classified_frame(spark: SparkSession, base: str) -> DataFrame:
    labels = indicators.direction_label(clean_closes(spark, base), HORIZON)
    return evaluation.classify(scores(spark, base), labels)


def binary_label(spark: SparkSession, base: str) -> DataFrame:
    """0/1 prediction per scored day by the evaluation rule (probability >= 0.5)."""
    return scores(spark, base).select("symbol", "date", "pred_prob", probability_rule("pred_prob").alias("prediction"))


def classified(spark: SparkSession, base: str) -> DataFrame:
    return classified_frame(spark, base)


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.confusion_matrix(classified_frame(spark, base))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.classification_metrics(classified_frame(spark, base))


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.log_loss(classified_frame(spark, base))


def direction_timeline(spark: SparkSession, base: str) -> DataFrame:
    c = classified_frame(spark, base)
    return c.select("symbol", "date", "prob", "label", (F.col("prediction") == F.col("label")).alias("correct"))


def class_weight(spark: SparkSession, base: str) -> DataFrame:
    train = direction_frame(clean_closes(spark, base)).where(F.col("split") == "train")
    return evaluation.class_weight(train)


SCALED_CTE = CLEAN_BARS_CTE + """,
scaled AS (
  SELECT symbol, date, close, lo, hi,
         2 * (close - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END - 1 AS scaled
  FROM (SELECT *, min(close) OVER (PARTITION BY symbol) AS lo, max(close) OVER (PARTITION BY symbol) AS hi FROM clean) t)"""

MINMAX_FIT_SQL = f"WITH {CLEAN_BARS_CTE} SELECT symbol, min(close) AS lo, max(close) AS hi FROM clean GROUP BY symbol"
MINMAX_SCALE_SQL = f"WITH {SCALED_CTE} SELECT symbol, date, close, scaled FROM scaled"
MINMAX_INVERT_SQL = f"""WITH {SCALED_CTE}
SELECT symbol, date, scaled, (scaled + 1) / 2 * CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END + lo AS restored FROM scaled"""

FORECAST_SAMPLES_CTE = SCALED_CTE + """,
windowed AS (
  SELECT symbol, date, close,
         lag(close) OVER w AS prev_close,
         list([CAST(scaled AS FLOAT)]) OVER (w ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS x,
         CAST(scaled AS FLOAT) AS y,
         row_number() OVER w AS pos,
         lead(close) OVER w IS NOT NULL AS has_next
  FROM scaled WINDOW w AS (PARTITION BY symbol ORDER BY date)),
samples AS (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS m,
         row_number() OVER (PARTITION BY symbol ORDER BY date) AS k
  FROM windowed WHERE pos > 19 AND has_next),
split_samples AS (
  SELECT symbol, date, close, prev_close, x, y,
         CASE WHEN k > m - round(m * 0.2) THEN 'test' ELSE 'train' END AS split
  FROM samples)"""

SEQUENCES_SQL = f"WITH {FORECAST_SAMPLES_CTE} SELECT symbol, date, x, y FROM split_samples"
TIME_SPLIT_SQL = f"WITH {FORECAST_SAMPLES_CTE} SELECT symbol, date, split FROM split_samples"
FORECAST_SAMPLES_SQL = f"WITH {FORECAST_SAMPLES_CTE} SELECT symbol, date, x, y, split FROM split_samples"
SAMPLES_PROFILE_SQL = f"""WITH {FORECAST_SAMPLES_CTE}
SELECT symbol, split, count(*) AS samples, CAST(max(len(x)) AS INTEGER) AS steps,
       CAST(max(len(x[1])) AS INTEGER) AS width, count(*) FILTER (WHERE y IS NULL) AS null_y
FROM split_samples GROUP BY symbol, split"""
PREVIOUS_CLOSE_RMSE_SQL = f"""WITH {FORECAST_SAMPLES_CTE}
SELECT symbol, split, count(*) AS n, sqrt(avg((close - prev_close) * (close - prev_close))) AS rmse
FROM split_samples GROUP BY symbol, split"""
PREVIOUS_CLOSE_MSE_SQL = f"""WITH {FORECAST_SAMPLES_CTE}
SELECT symbol, split, count(*) AS n,
       avg((CAST(y AS DOUBLE) - CAST(x[19][1] AS DOUBLE)) * (CAST(y AS DOUBLE) - CAST(x[19][1] AS DOUBLE))) AS mse
FROM split_samples GROUP BY symbol, split"""

DIRECTION_LABEL_CTE = CLEAN_BARS_CTE + """,
labels AS (
  SELECT symbol, date, CAST(ahead > close AS INTEGER) AS label FROM (
    SELECT symbol, date, close, lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) AS ahead FROM clean) t
  WHERE ahead IS NOT NULL)"""
DIRECTION_LABEL_SQL = f"WITH {DIRECTION_LABEL_CTE} SELECT * FROM labels"

DIRECTION_SAMPLES_CTE = SCALED_CTE + """,
dwin AS (
  SELECT symbol, date,
         list([CAST(scaled AS FLOAT)]) OVER (w ROWS BETWEEN 18 PRECEDING AND CURRENT ROW) AS x,
         CASE WHEN lead(close, 5) OVER w IS NOT NULL THEN CAST(lead(close, 5) OVER w > close AS INTEGER) END AS label,
         row_number() OVER w AS pos
  FROM scaled WINDOW w AS (PARTITION BY symbol ORDER BY date)),
dsamples AS (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS m, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k
  FROM dwin WHERE pos >= 19 AND label IS NOT NULL),
dsplit AS (
  SELECT symbol, date, x, label,
         CASE WHEN k > m - round(m * 0.2) THEN 'test'
              WHEN k > m - round(m * 0.2) - 5 THEN 'gap' ELSE 'train' END AS split
  FROM dsamples)"""
DIRECTION_SAMPLES_SQL = f"WITH {DIRECTION_SAMPLES_CTE} SELECT * FROM dsplit"
CLASS_WEIGHT_SQL = f"""WITH {DIRECTION_SAMPLES_CTE}
SELECT symbol, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) / count(*) FILTER (WHERE label = 1) END AS pos_weight
FROM dsplit WHERE split = 'train' GROUP BY symbol"""

BINARY_LABEL_SQL = f"""WITH {CLEAN_SCORES_CTE}
SELECT symbol, date, pred_prob, CAST(pred_prob >= 0.5 AS INTEGER) AS prediction FROM scores"""

CLASSIFIED_CTE = CLEAN_SCORES_CTE + "," + DIRECTION_LABEL_CTE.replace("\nresolved AS", "resolved AS", 1) + """,
classified AS (
  SELECT s.symbol, s.date, s.pred_prob AS prob, l.label, CAST(s.pred_prob >= 0.5 AS INTEGER) AS prediction
  FROM scores s JOIN labels l ON s.symbol = l.symbol AND s.date = l.date
  WHERE s.pred_prob IS NOT NULL),
cells AS (
  SELECT symbol,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM classified GROUP BY symbol)"""
CLASSIFIED_SQL = f"WITH {CLASSIFIED_CTE} SELECT * FROM classified"
CONFUSION_MATRIX_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT symbol, 1 AS label, 1 AS prediction, tp AS n FROM cells UNION ALL
SELECT symbol, 0, 1, fp FROM cells UNION ALL
SELECT symbol, 1, 0, fn FROM cells UNION ALL
SELECT symbol, 0, 0, tn FROM cells"""
CLASSIFICATION_METRICS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT symbol, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM cells"""
LOG_LOSS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT symbol, count(*) AS n,
       avg(-(label * CASE WHEN prob > 0 THEN greatest(ln(prob), -100) ELSE -100 END
             + (1 - label) * CASE WHEN 1 - prob > 0 THEN greatest(ln(1 - prob), -100) ELSE -100 END)) AS log_loss
FROM classified GROUP BY symbol"""
DIRECTION_TIMELINE_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT symbol, date, prob, label, prediction = label AS correct FROM classified"""
