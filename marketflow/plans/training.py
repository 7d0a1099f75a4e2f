"""Training jobs: pooled regressors and classifiers, per-symbol models,
histories and the two train-and-evaluate jobs.

Each job writes what it trains beside its outputs: a ``model_specs`` row and
``model_tensors`` rows per model, and the per-epoch history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow import schemas
from marketflow.functions.columns import sigmoid
from marketflow.models import scoring
from marketflow.models.published import PublishedModels
from marketflow.models.scoring import LIVE_CUTOFF
from marketflow.models.training import FitConfig, FitResult, fit_per_group, fit_pooled, training_frame
from marketflow.models.weights import Model
from marketflow.operators import backtest, evaluation, features, ticks
from marketflow.plans.bars import CLEAN_BARS_SCHEMA, clean_closes
from marketflow.plans.forecasting import LOOKBACK, direction_frame, unseen_direction_frame, write_forecast_samples
from marketflow.plans.models import LIVE_CLASSIFIER, load
from marketflow.plans.ticks import tick_returns
from marketflow.session import new_run_dir
from marketflow.sources.files import scan_csv
from marketflow.sources.sinks import write_table
from marketflow.sources.tables import read_model_specs, table_path

STEPS = LOOKBACK - 1

REGRESSORS = {
    "rnn": FitConfig(arch="rnn_regressor", hidden=32, layers=2, epochs=100, lr=0.01),
    "lstm": FitConfig(arch="lstm_regressor", hidden=32, layers=2, epochs=100, lr=0.01),
    "gru": FitConfig(arch="gru_regressor", hidden=32, layers=2, epochs=100, lr=0.01),
    "conv_gru": FitConfig(
        arch="conv_gru_regressor", hidden=32, layers=2, epochs=100, lr=0.01,
        early_stop_patience=5, plateau_factor=0.5, plateau_patience=5,
    ),
}
GRU_CLASSIFIER = FitConfig(
    arch="gru_classifier", hidden=128, layers=2, epochs=30, lr=9e-5, loss="bce", dropout=0.3, layer_dropout=False, clip_norm=1.0
)
ATTENTION_CLASSIFIER = FitConfig(
    arch="gru_attention_classifier", hidden=128, layers=2, epochs=100, lr=1e-4, loss="bce_logit", dropout=0.3, clip_norm=1.0
)


def _fit(spark: SparkSession, frame: DataFrame, cfg: FitConfig) -> FitResult:
    """Pooled training in 32-bit arithmetic, which halves its time."""
    return fit_pooled(spark, frame, replace(cfg, precision="float32"), STEPS)


DAILY_SCORES = "symbol string, date date, close double, pred_prob double"
RETRAINED = "event_id long, symbol string, ts timestamp, target int, logit double, prob double, prediction int"
TENSOR_SCHEMA = T.StructType(list(schemas.MODEL_TENSORS.fields))


def _partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def model_rows(spark: SparkSession, model_id: str, cfg: FitConfig, params: dict, feature_names: list[str], output: str, cutoff: float | None):
    """The spec row and tensor rows of a trained model."""
    spec = spark.createDataFrame(
        [(model_id, cfg.arch, cfg.input_size, cfg.hidden, cfg.layers, cfg.dropout, cfg.bidirectional, LOOKBACK, output, cutoff,
          feature_names, dt.datetime.now(dt.timezone.utc))],
        schemas.MODEL_SPECS,
    )
    tensors = spark.createDataFrame(
        [(model_id, name, [int(d) for d in arr.shape], [float(v) for v in arr.reshape(-1)]) for name, arr in sorted(params.items())],
        TENSOR_SCHEMA,
    )
    return spec, tensors


def save_models(spark: SparkSession, out: str, models: list[tuple[str, FitConfig, FitResult, list[str], str, float | None]]) -> None:
    """Write the models where :func:`marketflow.plans.models.load` finds them, given the folder ``out``."""
    specs, tensors = None, None
    for model_id, cfg, res, names, output, cutoff in models:
        s, t = model_rows(spark, model_id, cfg, res.params, names, output, cutoff)
        specs = s if specs is None else specs.unionByName(s)
        tensors = t if tensors is None else tensors.unionByName(t)
    write_table(specs, table_path(out, "model_specs"))
    write_table(tensors, table_path(out, "model_tensors"))


def as_model(model_id: str, cfg: FitConfig, res: FitResult, names: list[str]) -> Model:
    return Model(model_id, cfg.arch, cfg.input_size, cfg.hidden, cfg.layers, names, res.params)


# --------------------------------------------------------------- regressors


def _forecast_training(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the samples job, then read its samples back for training."""
    paths = write_forecast_samples(spark, base, out)
    samples = spark.read.parquet(paths["samples"])
    frame = training_frame(samples.where(F.col("split") == "train"), "y", partitions=_partitions(spark))
    return samples, frame


def _history_frame(spark: SparkSession, res: FitResult, cols: list[str]) -> DataFrame:
    pdf = res.history[cols].copy()
    pdf["epoch"] = pdf["epoch"].astype("int32")
    types = {"epoch": T.IntegerType(), "loss": T.DoubleType(), "lr": T.DoubleType(), "accuracy": T.DoubleType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in cols])
    return spark.createDataFrame(pdf, schema)


def fit_regressor(spark: SparkSession, base: str, name: str, out: str | None = None) -> DataFrame:
    """Train one pooled regressor on all symbols' training samples.

    The model is saved as ``close_<name>`` in ``out`` (default: a new run folder).
    """
    out = out or new_run_dir(spark, f"fit_{name}")
    _, frame = _forecast_training(spark, base, out)
    cfg = REGRESSORS[name]
    try:
        res = _fit(spark, frame, cfg)
    finally:
        frame.unpersist()
    save_models(spark, out, [(f"close_{name}", cfg, res, ["close"], "scaled_close", None)])
    cols = ["epoch", "loss", "lr"] if cfg.plateau_factor else ["epoch", "loss"]
    path = write_table(_history_frame(spark, res, cols), f"{out}/history")
    return spark.read.parquet(path)


def fit_rnn(spark: SparkSession, base: str) -> DataFrame:
    return fit_regressor(spark, base, "rnn")


def fit_lstm(spark: SparkSession, base: str) -> DataFrame:
    return fit_regressor(spark, base, "lstm")


def fit_gru(spark: SparkSession, base: str) -> DataFrame:
    return fit_regressor(spark, base, "gru")


def fit_conv_gru(spark: SparkSession, base: str) -> DataFrame:
    return fit_regressor(spark, base, "conv_gru")


def _train_regressors(spark: SparkSession, base: str, out: str):
    samples, frame = _forecast_training(spark, base, out)
    results = {}
    try:
        for name, cfg in REGRESSORS.items():
            results[name] = _fit(spark, frame, cfg)
    finally:
        frame.unpersist()
    save_models(spark, out, [(f"close_{n}", REGRESSORS[n], r, ["close"], "scaled_close", None) for n, r in results.items()])
    return samples, results


def training_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch loss of the four regressors, each with its own fit time."""
    out = new_run_dir(spark, "training_history")
    _, results = _train_regressors(spark, base, out)
    frames = []
    for name, res in results.items():
        pdf = res.history[["epoch", "loss"]].copy()
        pdf.insert(0, "model", name)
        pdf["seconds"] = res.seconds
        frames.append(pdf)
    pdf = pd.concat(frames, ignore_index=True)
    pdf["epoch"] = pdf["epoch"].astype("int32")
    schema = "model string, epoch int, loss double, seconds double"
    path = write_table(spark.createDataFrame(pdf, schema), f"{out}/history")
    return spark.read.parquet(path)


def forecast_train_eval(spark: SparkSession, base: str) -> DataFrame:
    """Samples, four regressors, scoring with final weights, RMSE in price units."""
    out = new_run_dir(spark, "forecast_train_eval")
    samples, results = _train_regressors(spark, base, out)
    scaler = spark.read.parquet(f"{out}/scaler")
    cleaned = spark.read.schema(CLEAN_BARS_SCHEMA).parquet(f"{out}/clean_bars")
    scored = samples.join(scaler, "symbol").join(cleaned.select("symbol", "date", "close"), ["symbol", "date"])
    cols = []
    for name, res in results.items():
        udf = scoring.regressor_udf(spark, as_model(name, REGRESSORS[name], res, ["close"]))
        cols.append(F.struct(F.lit(name).alias("model"), features.invert_column(udf(F.col("x"))).alias("pred")))
    preds = scored.select("symbol", "date", "split", F.col("close").alias("actual"), F.inline(F.array(*cols)))
    pred_path = write_table(preds, f"{out}/predictions")
    preds = spark.read.parquet(pred_path)
    errors = evaluation.rmse(preds, ["model", "split"])
    report = errors.groupBy("model").agg(
        F.max(F.when(F.col("split") == "train", F.col("rmse"))).alias("train_rmse"),
        F.max(F.when(F.col("split") == "test", F.col("rmse"))).alias("test_rmse"),
    )
    seconds = spark.createDataFrame([(n, float(r.seconds)) for n, r in results.items()], "model string, seconds double")
    report = report.join(seconds, "model").select("model", "train_rmse", "test_rmse", "seconds")
    path = write_table(report, f"{out}/report")
    return spark.read.parquet(path)


# -------------------------------------------------------------- classifiers


def _direction_training(spark: SparkSession, base: str, out: str) -> tuple[DataFrame, DataFrame]:
    path = write_table(direction_frame(clean_closes(spark, base)), f"{out}/samples")
    samples = spark.read.parquet(path)
    frame = training_frame(samples.where(F.col("split") == "train"), "label", partitions=_partitions(spark))
    return samples, frame


def _pos_weight(frame: DataFrame) -> float | None:
    counts = frame.agg(F.sum("total").alias("pos"), F.sum("rows").alias("n")).first()
    if not counts["pos"]:
        return None
    return float((counts["n"] - counts["pos"]) / counts["pos"])


def _fit_classifier(spark: SparkSession, frame: DataFrame, which: str) -> tuple[FitConfig, FitResult] | None:
    if which == "gru_classifier":
        cfg = GRU_CLASSIFIER
    else:
        pw = _pos_weight(frame)
        if pw is None:
            return None
        cfg = FitConfig(**{**ATTENTION_CLASSIFIER.__dict__, "pos_weight": pw})
    return cfg, _fit(spark, frame, cfg)


def fit_classifier(spark: SparkSession, base: str, which: str, out: str | None = None) -> DataFrame:
    """Train a direction classifier; it is saved as ``dir5_<which>`` in ``out`` (default: a new run folder)."""
    out = out or new_run_dir(spark, f"fit_{which}")
    _, frame = _direction_training(spark, base, out)
    try:
        fitted = _fit_classifier(spark, frame, which)
    finally:
        frame.unpersist()
    schema = "epoch int, loss double, accuracy double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    cfg, res = fitted
    output = "probability" if which == "gru_classifier" else "logit"
    save_models(spark, out, [(f"dir5_{which}", cfg, res, ["close"], output, 0.5)])
    path = write_table(_history_frame(spark, res, ["epoch", "loss", "accuracy"]), f"{out}/history")
    return spark.read.parquet(path)


def fit_gru_classifier(spark: SparkSession, base: str) -> DataFrame:
    return fit_classifier(spark, base, "gru_classifier")


def fit_attention_classifier(spark: SparkSession, base: str) -> DataFrame:
    return fit_classifier(spark, base, "attention_classifier")


def direction_train_eval(spark: SparkSession, base: str) -> DataFrame:
    """Both classifiers trained, then scored on the test split (probability >= 0.5)."""
    out = new_run_dir(spark, "direction_train_eval")
    samples, frame = _direction_training(spark, base, out)
    fitted = {}
    try:
        for which in ("gru_classifier", "attention_classifier"):
            f = _fit_classifier(spark, frame, which)
            if f is not None:
                fitted[which] = f
    finally:
        frame.unpersist()
    save_models(
        spark,
        out,
        [(f"dir5_{w}", c, r, ["close"], "probability" if w == "gru_classifier" else "logit", 0.5) for w, (c, r) in fitted.items()],
    )
    test = samples.where(F.col("split") == "test")
    cols = []
    for which, (cfg, res) in fitted.items():
        model = as_model(which, cfg, res, ["close"])
        udf = scoring.regressor_udf(spark, model)
        raw = udf(F.col("x"))
        prob = raw if which == "gru_classifier" else F.lit(1.0) / (F.lit(1.0) + F.exp(-raw))
        cols.append(F.struct(F.lit(which).alias("model"), prob.alias("prob")))
    preds = test.select("symbol", "date", "label", F.inline(F.array(*cols))).withColumn(
        "prediction", (F.col("prob") >= 0.5).cast("int")
    )
    pred_path = write_table(preds, f"{out}/test_predictions")
    metrics = evaluation.classification_metrics(spark.read.parquet(pred_path), ["model"])
    path = write_table(metrics, f"{out}/report")
    return spark.read.parquet(path)


def classifier_backtest(spark: SparkSession, base: str, epochs: int = 100) -> DataFrame:
    """From bars to a backtest: train the direction classifier and trade the 0.6 / 0.4 rule on its scores of unseen days.

    The scores are written as a CSV file with a header, the form in which
    other tools deliver theirs, and the backtest reads that file.
    """
    out = new_run_dir(spark, "classifier_backtest")
    bars = spark.read.schema(CLEAN_BARS_SCHEMA).parquet(write_table(clean_closes(spark, base), f"{out}/clean_bars"))
    samples = spark.read.parquet(write_table(unseen_direction_frame(bars), f"{out}/samples"))
    frame = training_frame(samples.where(F.col("split") == "train"), "label", partitions=_partitions(spark))
    try:
        weight = _pos_weight(frame)
        if weight is None:
            return backtest.backtest(spark.createDataFrame([], DAILY_SCORES))
        cfg = replace(ATTENTION_CLASSIFIER, pos_weight=weight, epochs=epochs)
        result = _fit(spark, frame, cfg)
    finally:
        frame.unpersist()
    save_models(spark, out, [("dir5_attention", cfg, result, ["close"], "logit", 0.5)])
    score = scoring.regressor_udf(spark, load(spark, out, "dir5_attention"))
    tested = samples.where(F.col("split") == "test").join(bars.select("symbol", "date", "close"), ["symbol", "date"])
    scores = tested.select("symbol", "date", "close", sigmoid(score(F.col("x"))).alias("pred_prob"))
    scores.write.option("header", "true").csv(f"{out}/scores")
    return backtest.backtest(scan_csv(spark, f"{out}/scores", DAILY_SCORES))


def latest_share(rows: DataFrame, share: float) -> Column:
    """Whether a row is among the last ``round(share * M)`` of all M ``rows`` by (ts, event_id).

    Minutes are counted first, so only the minute with the boundary is put in order.
    """
    minute = F.date_trunc("minute", "ts")
    counts = rows.groupBy(minute.alias("minute")).agg(F.count("*").alias("n"))
    wanted = int(rows.count() * share + 0.5)
    if not wanted:
        return F.lit(False)
    later = Window.orderBy(F.desc("minute"))
    edge = counts.withColumn("through", F.sum("n").over(later)).where(F.col("through") >= wanted).orderBy(F.desc("minute")).first()
    rank = F.row_number().over(Window.orderBy(F.desc("ts"), F.desc("event_id")))
    within = rows.where(minute == F.lit(edge["minute"])).select("ts", "event_id", rank.alias("rank"))
    last = within.where(F.col("rank") == wanted - (edge["through"] - edge["n"])).first()
    return (F.col("ts") > F.lit(last["ts"])) | ((F.col("ts") == F.lit(last["ts"])) & (F.col("event_id") >= last["event_id"]))


def retrain_live_model(spark: SparkSession, base: str, epochs: int = 100) -> DataFrame:
    """Train the live classifier anew on labelled ticks, publish it and score the latest fifth of them with it.

    The new model has the configuration and inputs of the saved one. It is
    published as the live job expects it, for ticks that arrive after the
    ones it has seen, and loaded from there for the scores.
    """
    out = new_run_dir(spark, "retrain_live_model")
    spec = read_model_specs(spark, base).where(F.col("model_id") == LIVE_CLASSIFIER).first()
    ticked = tick_returns(spark, base)
    ticked = ticked.withColumn("features", ticks.feature_vector(ticked, spec["feature_names"]))
    usable = F.col("target").isin(0, 1) & ~F.exists("features", lambda value: value.isNull() | F.isnan(value))
    rows = spark.read.parquet(write_table(ticked.where(usable), f"{out}/samples"))
    test = latest_share(rows, 0.2)
    frame = training_frame(rows.where(~test).withColumn("x", F.array("features")), "target", ("event_id",), _partitions(spark))
    try:
        weight = _pos_weight(frame)
        if weight is None:
            return spark.createDataFrame([], RETRAINED)
        cfg = replace(ATTENTION_CLASSIFIER, input_size=len(spec["feature_names"]), hidden=spec["hidden_size"], layers=spec["num_layers"],
                      dropout=spec["dropout"], pos_weight=weight, epochs=epochs)
        result = fit_pooled(spark, frame, replace(cfg, precision="float32"), 1)
    finally:
        frame.unpersist()
    write_table(_history_frame(spark, result, ["epoch", "loss", "accuracy"]), f"{out}/history")
    name = f"{LIVE_CLASSIFIER}_retrained"
    specs, tensors = model_rows(spark, name, cfg, result.params, list(spec["feature_names"]), "logit", LIVE_CUTOFF)
    published = PublishedModels(f"{out}/published")
    begin = rows.where(test).agg(F.min("ts")).first()[0]
    published.publish(specs, tensors, name, begin or dt.datetime.now(dt.timezone.utc))
    latest = published.latest(spark)
    score = scoring.classifier_udf(spark, latest)
    return rows.where(test).select("event_id", "symbol", "ts", "target", score(F.col("features")).alias("s")).select(
        "event_id", "symbol", "ts", "target", "s.logit", "s.prob", "s.prediction")


# --------------------------------------------------------------- per symbol


def fit_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """One GRU regressor per symbol, trained where the symbol's samples live.

    History and weights come back from one ``applyInPandas`` pass, which is
    persisted so the two tables are written without training twice.
    """
    out = new_run_dir(spark, "fit_per_symbol")
    paths = write_forecast_samples(spark, base, out)
    train = spark.read.parquet(paths["samples"]).where(F.col("split") == "train")
    trained = fit_per_group(train, REGRESSORS["gru"], STEPS).persist()
    try:
        tensors = trained.where(F.col("tensor").isNotNull()).select(
            F.concat(F.lit("close_gru_"), F.col("group")).alias("model_id"),
            F.col("group").alias("symbol"),
            "tensor",
            "shape",
            "values",
        )
        write_table(tensors, f"{out}/model_tensors")
        history = trained.where(F.col("epoch").isNotNull()).select(F.col("group").alias("symbol"), "epoch", "loss")
        path = write_table(history, f"{out}/history")
    finally:
        trained.unpersist()
    return spark.read.parquet(path)


def per_symbol_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE in price units of per-symbol GRU models against one pooled GRU.

    Both are trained on the same training samples (same configuration and
    initialisation); per-symbol models score their own symbol's samples
    through a co-grouped pass, the pooled model through the broadcast
    scorer. One row per (symbol, split).
    """
    out = new_run_dir(spark, "per_symbol_rmse")
    paths = write_forecast_samples(spark, base, out)
    samples = spark.read.parquet(paths["samples"])
    cfg = REGRESSORS["gru"]
    trained = fit_per_group(samples.where(F.col("split") == "train"), cfg, STEPS).persist()
    try:
        tensors = trained.where(F.col("tensor").isNotNull()).select(F.col("group").alias("symbol"), "tensor", "shape", "values")
        tensor_path = write_table(tensors, f"{out}/per_symbol_tensors")
    finally:
        trained.unpersist()
    own = scoring.score_per_group(samples, spark.read.parquet(tensor_path), cfg.arch, cfg.layers).select(
        F.col("group").alias("symbol"), "date", F.col("pred_scaled").alias("own_scaled")
    )
    frame = training_frame(samples.where(F.col("split") == "train"), "y", partitions=_partitions(spark))
    try:
        pooled = _fit(spark, frame, cfg)
    finally:
        frame.unpersist()
    pooled_udf = scoring.regressor_udf(spark, as_model("pooled", cfg, pooled, ["close"]))
    scaler = spark.read.parquet(paths["scaler"])
    cleaned = spark.read.schema(CLEAN_BARS_SCHEMA).parquet(paths["clean"]).select("symbol", "date", "close")
    scored = (
        samples.join(own, ["symbol", "date"])
        .join(scaler, "symbol")
        .join(cleaned, ["symbol", "date"])
        .withColumn("own", features.invert_column("own_scaled"))
        .withColumn("pooled", features.invert_column(pooled_udf(F.col("x"))))
    )
    own_err = F.col("close") - F.col("own")
    pooled_err = F.col("close") - F.col("pooled")
    return scored.groupBy("symbol", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(own_err * own_err)).alias("per_symbol_rmse"),
        F.sqrt(F.avg(pooled_err * pooled_err)).alias("pooled_rmse"),
    )
