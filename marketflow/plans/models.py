"""Batch scoring jobs with the saved models of the weight table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import binary_label, utc_date
from marketflow.models import scoring, weights
from marketflow.operators import evaluation, features, ticks
from marketflow.plans.bars import clean_closes
from marketflow.plans.forecasting import LOOKBACK, TEST_SHARE, forecast_frame, scaled_bars
from marketflow.plans.ticks import tick_returns
from marketflow.sources.tables import read_model_specs, read_model_tensors, read_table

GRU_REGRESSOR = "close_gru_v1"
RNN_REGRESSOR = "close_rnn_v1"
LIVE_CLASSIFIER = "dir5_attn_v3"


def load(spark: SparkSession, base: str, model_id: str) -> weights.Model:
    return weights.load_model(read_model_specs(spark, base), read_model_tensors(spark, base), model_id)


def model_weights_check(spark: SparkSession, base: str) -> DataFrame:
    return weights.model_weights_check(read_model_specs(spark, base), read_model_tensors(spark, base))


def regressor_forecasts(spark: SparkSession, base: str, model_ids: tuple[str, ...]) -> DataFrame:
    """Every forecasting sample scored by each model, in scaled and price units.

    All models score the same lazily built samples in one pass; the forecast
    is inverted with the symbol's range carried on each sample.
    """
    frame = forecast_frame(clean_closes(spark, base))
    cols = []
    for mid in model_ids:
        udf = scoring.regressor_udf(spark, load(spark, base, mid))
        cols.append(udf(F.col("x")).alias(f"scaled_{mid}"))
    scored = frame.select("symbol", "date", "split", "close", "lo", "hi", *cols)
    for mid in model_ids:
        scored = scored.withColumn(f"pred_{mid}", features.invert_column(f"scaled_{mid}"))
    return scored


def predict_regressor(spark: SparkSession, base: str) -> DataFrame:
    scored = regressor_forecasts(spark, base, (GRU_REGRESSOR,))
    return scored.select(
        "symbol",
        "date",
        "split",
        F.col(f"scaled_{GRU_REGRESSOR}").alias("pred_scaled"),
        F.col(f"pred_{GRU_REGRESSOR}").alias("pred"),
    )


def saved_model_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE in price units per model and split, over all symbols."""
    models = (GRU_REGRESSOR, RNN_REGRESSOR)
    scored = regressor_forecasts(spark, base, models)
    long = scored.select(
        "split",
        F.col("close").alias("actual"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("model_id"), F.col(f"pred_{m}").alias("pred")) for m in models])),
    )
    return evaluation.rmse(long, ["model_id", "split"]).select("model_id", "split", "n", "rmse")


def prediction_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Train and test forecasts on their target dates along the full history.

    Every clean bar is kept with its sample flag, so the timeline, the split
    and the forecasts come from one windowed pass over each symbol; bars of
    symbols without samples are dropped by a per-symbol window flag.
    """
    model = load(spark, base, GRU_REGRESSOR)
    steps = features.with_forecast_steps(scaled_bars(clean_closes(spark, base)), LOOKBACK)
    timeline = features.with_split(steps, TEST_SHARE, flag="is_sample")
    has_samples = F.max(F.col("is_sample").cast("int")).over(Window.partitionBy("symbol")) == 1
    udf = scoring.regressor_udf(spark, model)
    pred = features.invert_column(udf(F.when(F.col("is_sample"), F.col("x"))))
    return timeline.withColumn("_keep", has_samples).where(F.col("_keep")).select(
        "symbol",
        "date",
        F.col("close").alias("actual"),
        F.when(F.col("split") == "train", pred).alias("train_pred"),
        F.when(F.col("split") == "test", pred).alias("test_pred"),
    )


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    scored = regressor_forecasts(spark, base, (GRU_REGRESSOR, RNN_REGRESSOR))
    return scored.where(F.col("split") == "train").select(
        "symbol",
        "date",
        F.col("close").alias("actual"),
        F.col(f"pred_{GRU_REGRESSOR}").alias("gru"),
        F.col(f"pred_{RNN_REGRESSOR}").alias("rnn"),
    )


def next_close_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's next, not yet known close, forecast from its latest bars.

    Symbols with fewer bars than a sample has steps give no row.
    """
    steps = LOOKBACK - 1
    newest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    latest = scaled_bars(clean_closes(spark, base)).withColumn("age", F.row_number().over(newest)).where(F.col("age") <= steps)
    samples = latest.groupBy("symbol", "lo", "hi").agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"),
        F.array_sort(F.collect_list(F.struct("date", F.col("scaled").cast("float").alias("v")))).alias("rows"),
    ).where(F.size("rows") == steps).withColumn("x", F.transform("rows", lambda row: F.array(row["v"])))
    ids = (GRU_REGRESSOR, RNN_REGRESSOR)
    scored = samples.select("*", *[scoring.regressor_udf(spark, load(spark, base, m))(F.col("x")).alias(m) for m in ids])
    forecasts = [F.struct(F.lit(m).alias("model_id"), "last_date", "last_close", features.invert_column(m).alias("pred")) for m in ids]
    return scored.select("symbol", F.inline(F.array(*forecasts)))


def scaler_leak_check(spark: SparkSession, base: str) -> DataFrame:
    """Test error of the saved regressors with the scaler fitted on all bars and on the training period alone."""
    steps = features.with_forecast_steps(scaled_bars(clean_closes(spark, base)), LOOKBACK)
    marked = features.with_split(steps, TEST_SHARE, flag="is_sample").select(
        "symbol", "date", "close", "split", F.struct("lo", "hi", "x").alias("full"))
    ranged = features.with_train_range(marked).withColumn("scaled", features.scale_column("close"))
    frame = features.with_forecast_steps(ranged, LOOKBACK).where(F.col("split") == "test")
    errors = []
    for model_id in (GRU_REGRESSOR, RNN_REGRESSOR):
        udf = scoring.regressor_udf(spark, load(spark, base, model_id))
        frame = frame.withColumn(f"train_{model_id}", udf(F.col("x"))).withColumn(f"full_{model_id}", udf(F.col("full.x")))
        errors.append(F.struct(
            F.lit(model_id).alias("model_id"),
            (features.invert_column(f"train_{model_id}") - F.col("close")).alias("train"),
            F.col(f"full_{model_id}").alias("full_scaled")))
    long = frame.select("symbol", "close", F.col("full.lo").alias("lo"), F.col("full.hi").alias("hi"), F.inline(F.array(*errors)))
    full = features.invert_column("full_scaled") - F.col("close")
    return long.groupBy("model_id", "symbol").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(full * full)).alias("rmse_full"),
        F.sqrt(F.avg(F.col("train") * F.col("train"))).alias("rmse_train"))


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Every model saved by a training run with its test metrics.

    Regressors forecast all test samples; classifiers score every labelled
    tick that has all their features, with the label 1 from a probability of
    one half. All models of a kind are scored in one pass over its rows.
    """
    specs, tensors = read_table(spark, base, "run_specs"), read_table(spark, base, "run_tensors")
    saved = [weights.load_model(specs, tensors, row["model_id"]) for row in specs.select("model_id").collect()]
    regressors = [m for m in saved if m.arch.endswith("regressor")]
    classifiers = [m for m in saved if m.arch.endswith("classifier")]
    metrics = []
    if regressors:
        frame = forecast_frame(clean_closes(spark, base)).where(F.col("split") == "test")
        scored = frame.select("close", "lo", "hi", *[
            scoring.regressor_udf(spark, m)(F.col("x")).alias(f"m{i}") for i, m in enumerate(regressors)])
        long = scored.select(F.col("close").alias("actual"), F.inline(F.array(*[
            F.struct(F.lit(m.model_id).alias("model_id"), features.invert_column(f"m{i}").alias("pred"))
            for i, m in enumerate(regressors)])))
        metrics.append(evaluation.rmse(long, ["model_id"]))
    if classifiers:
        ticked = tick_returns(spark, base).where(F.col("target").isin(0, 1))
        scored = ticked.select(F.col("target").alias("label"), *[
            scoring.classifier_udf(spark, m)(ticks.feature_vector(ticked, m.feature_names)).alias(f"m{i}")
            for i, m in enumerate(classifiers)])
        long = scored.select("label", F.inline(F.array(*[
            F.struct(F.lit(m.model_id).alias("model_id"), binary_label(F.col(f"m{i}.prob")).alias("prediction"))
            for i, m in enumerate(classifiers)]))).where(F.col("prediction").isNotNull())
        cells = evaluation.classification_metrics(long, ["model_id"])
        metrics.append(cells.select("model_id", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"), "accuracy", "f1"))
    board = specs.select("run_id", "model_id", "arch")
    if not metrics:
        metrics = [spark.createDataFrame([], "model_id string, n long")]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), metrics)
    for column in {"rmse", "accuracy", "f1"} - set(found.columns):
        found = found.withColumn(column, F.lit(None).cast("double"))
    return board.join(found, "model_id", "left").select(
        "run_id", "model_id", "arch", F.coalesce("n", F.lit(0)).alias("n"), "rmse", "accuracy", "f1")


def tick_features(spark: SparkSession, base: str, model: weights.Model) -> DataFrame:
    """De-duplicated ticks with returns and the model's input vector."""
    rows = tick_returns(spark, base)
    return rows.withColumn("features", ticks.feature_vector(rows, model.feature_names))


def feature_vector(spark: SparkSession, base: str) -> DataFrame:
    model = load(spark, base, LIVE_CLASSIFIER)
    return tick_features(spark, base, model).select("event_id", "features")


def predict_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Every valid de-duplicated tick scored by the live classifier (one step)."""
    model = load(spark, base, LIVE_CLASSIFIER)
    rows = tick_features(spark, base, model)
    score = scoring.classifier_udf(spark, model)
    return rows.select("event_id", "symbol", score(F.col("features")).alias("s")).select(
        "event_id", "symbol", "s.logit", "s.prob", "s.prediction"
    )


def sequence_score(spark: SparkSession, base: str, steps: int = 20) -> DataFrame:
    """Every tick scored by the live classifier over its trailing sequence.

    The sequence is the symbol's latest ``steps`` feature vectors up to and
    including the tick (fewer at the start), so attention pooling sees the
    history; the decision rule is the live one (logit above 0.5).
    """
    model = load(spark, base, LIVE_CLASSIFIER)
    rows = tick_features(spark, base, model)
    seqs = ticks.trailing_sequences(rows, "features", steps)
    score = scoring.sequence_classifier_udf(spark, model)
    return seqs.select("event_id", "symbol", "n_steps", score(F.col("x")).alias("s")).select(
        "event_id", "symbol", "n_steps", "s.logit", "s.prob", "s.prediction"
    )


def live_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Daily hit rates of the live classifier per symbol and UTC day.

    Ticks that carry a target (the realised direction) are scored one step
    at a time with the live rule; counts and accuracy, precision, recall and
    F1 for class 1 follow per (symbol, day).
    """
    model = load(spark, base, LIVE_CLASSIFIER)
    rows = tick_features(spark, base, model).where(F.col("target").isNotNull())
    score = scoring.classifier_udf(spark, model)
    scored = rows.select(
        "symbol", utc_date("ts").alias("date"), F.col("target").alias("label"), score(F.col("features")).alias("s")
    ).where(F.col("s.prediction").isNotNull())
    return evaluation.classification_metrics(
        scored.select("symbol", "date", "label", F.col("s.prediction").alias("prediction")), ["symbol", "date"]
    )
