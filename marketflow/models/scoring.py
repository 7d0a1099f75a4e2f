"""Scoring inside Spark tasks.

Weights travel as a broadcast (their size is checked when the model is
loaded), so each Python worker unpacks them once; rows reach the model in
Arrow batches through iterator pandas UDFs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketflow.models import networks
from marketflow.models.weights import Model

LIVE_CUTOFF = 0.5  # the live rule compares the logit itself with 0.5
SCORED_ROWS = 512  # rows of an Arrow batch in one forward pass, whose arrays grow with rows x steps x hidden units


def model_outputs(arch: str, params: dict, layers: int, x: np.ndarray) -> np.ndarray:
    """The model's output per row of ``x`` [B, T, F], a bounded number of rows at a time."""
    parts = [networks.forward(arch, params, layers, x[i : i + SCORED_ROWS], keep=False)[0] for i in range(0, len(x), SCORED_ROWS)]
    return np.concatenate(parts)


def stack_steps(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Nested step arrays to a [B, T, F] float array and a row-validity mask."""
    rows, ok = [], np.ones(len(values), dtype=bool)
    width = None
    for i, v in enumerate(values):
        if v is None:
            ok[i] = False
            rows.append(None)
            continue
        try:
            arr = np.stack([np.asarray(step, dtype=np.float64) for step in v])
        except (TypeError, ValueError):
            ok[i] = False
            rows.append(None)
            continue
        if np.isnan(arr).any():
            ok[i] = False
        rows.append(arr)
        width = arr.shape if width is None else width
    if width is None:
        return np.zeros((len(values), 0, 0)), ok
    filler = np.zeros(width)
    stacked = np.stack([r if (r is not None and r.shape == width) else filler for r in rows])
    ok &= np.array([r is not None and r.shape == width for r in rows])
    return stacked, ok


def stack_flat(values: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Flattened step arrays (``steps x width`` values per row) to [B, T, F].

    One NumPy call stacks the whole Arrow batch; rows that are NULL, ragged or
    hold a missing value are masked out.
    """
    present = values.notna().to_numpy()
    rows = values.to_numpy()[present]
    if not len(rows):
        return np.zeros((len(values), 0, width)), present
    try:
        mat = np.stack(rows).astype(np.float64)
    except ValueError:
        stacked, ok = stack_steps(values.map(lambda v: None if v is None else np.asarray(v).reshape(-1, width)))
        return stacked, ok
    full = np.zeros((len(values), mat.shape[1]))
    full[present] = mat
    ok = present & ~np.isnan(full).any(axis=1)
    return full.reshape(len(values), -1, width), ok


def regressor_udf(spark: SparkSession, model: Model):
    """A function mapping a column of step arrays (array<array<float>>) to the
    model's output, through an Arrow-batched pandas UDF.

    The steps are flattened in Spark and stacked per batch in one call.
    """
    bc = spark.sparkContext.broadcast((model.arch, model.num_layers, model.weights))
    width = model.input_size

    @F.pandas_udf(T.DoubleType())
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        arch, layers, params = bc.value
        for x in batches:
            arr, ok = stack_flat(x, width)
            out = np.full(len(x), np.nan)
            if ok.any():
                out[ok] = model_outputs(arch, params, layers, arr[ok])
            yield pd.Series(out).where(ok, None)

    def apply(steps):
        col = F.col(steps) if isinstance(steps, str) else steps
        return predict(F.flatten(col))

    return apply


def classifier_udf(spark: SparkSession, model: Model, cutoff: float = LIVE_CUTOFF):
    """A pandas UDF mapping one feature vector per tick to (logit, prob, prediction).

    Each vector is a one-step sequence from a zero state, so attention has a
    single weight of 1; dropout is off. A vector with a missing value gives
    NULLs.
    """
    bc = spark.sparkContext.broadcast((model.arch, model.num_layers, model.weights))
    model_width = model.input_size
    schema = T.StructType([
        T.StructField("logit", T.DoubleType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ])

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        arch, layers, params = bc.value
        for feats in batches:
            arr, ok = stack_flat(feats, model_width)
            logit = np.full(len(feats), np.nan)
            if ok.any():
                z = model_outputs(arch, params, layers, arr[ok])
                if arch == "gru_classifier":
                    z = np.log(z) - np.log1p(-z)
                logit[ok] = z
            prob = networks.sigmoid(np.where(ok, logit, 0.0))
            frame = pd.DataFrame({
                "logit": pd.Series(logit).where(ok, None),
                "prob": pd.Series(prob).where(ok, None),
                "prediction": pd.Series((logit > cutoff).astype("int32")).where(ok, None),
            })
            yield frame

    return score


def score_column(udf, col: str | Column) -> Column:
    return udf(F.col(col) if isinstance(col, str) else col)


def sequence_classifier_udf(spark: SparkSession, model: Model, cutoff: float = LIVE_CUTOFF):
    """A function scoring a column of variable-length sequences
    (array<array<float>>) with a classifier; gives (logit, prob, prediction).

    The steps are flattened in Spark. Rows of one Arrow batch are grouped by
    sequence length; a sequence with a missing value gives NULLs.
    """
    bc = spark.sparkContext.broadcast((model.arch, model.num_layers, model.weights))
    width = model.input_size
    schema = T.StructType([
        T.StructField("logit", T.DoubleType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ])

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        arch, layers, params = bc.value
        for seqs in batches:
            lengths = seqs.map(lambda v: -1 if v is None else len(v)).to_numpy()
            logit = np.full(len(seqs), np.nan)
            ok = np.zeros(len(seqs), dtype=bool)
            for length in np.unique(lengths[lengths > 0]):
                idx = np.flatnonzero(lengths == length)
                arr, good = stack_flat(seqs.iloc[idx].reset_index(drop=True), width)
                if good.any():
                    z = model_outputs(arch, params, layers, arr[good])
                    if arch == "gru_classifier":
                        z = np.log(z) - np.log1p(-z)
                    logit[idx[good]] = z
                    ok[idx[good]] = True
            prob = networks.sigmoid(np.where(ok, logit, 0.0))
            yield pd.DataFrame({
                "logit": pd.Series(logit).where(ok, None),
                "prob": pd.Series(prob).where(ok, None),
                "prediction": pd.Series((logit > cutoff).astype("int32")).where(ok, None),
            })

    def apply(steps: str | Column) -> Column:
        return score(F.flatten(F.col(steps) if isinstance(steps, str) else steps))

    return apply


def score_per_group(samples: DataFrame, tensors: DataFrame, arch: str, num_layers: int, width: int = 1, group: str = "symbol") -> DataFrame:
    """Score each group's samples with that group's own model.

    ``samples`` has ``group``, ``date`` and step arrays ``x``; ``tensors``
    holds one model per group as (group, tensor, shape, values) rows. The two
    are co-grouped, so each task sees one group's samples and one model's
    weights; no model is broadcast to every worker.
    """
    s = samples.select(F.col(group).alias("group"), "date", F.flatten("x").cast("array<double>").alias("xf"))
    t = tensors.select(F.col(group).alias("group"), "tensor", "shape", "values")
    schema = T.StructType([
        T.StructField("group", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pred_scaled", T.DoubleType()),
    ])

    def run(sample_pdf: pd.DataFrame, tensor_pdf: pd.DataFrame) -> pd.DataFrame:
        if not len(sample_pdf) or not len(tensor_pdf):
            return pd.DataFrame({"group": [], "date": [], "pred_scaled": []})
        params = {
            r.tensor: np.asarray(r.values, dtype=np.float64).reshape([int(d) for d in r.shape])
            for r in tensor_pdf.itertuples(index=False)
        }
        arr, ok = stack_flat(sample_pdf["xf"], width)
        out = np.full(len(sample_pdf), np.nan)
        if ok.any():
            out[ok] = model_outputs(arch, params, num_layers, arr[ok])
        return pd.DataFrame({"group": sample_pdf["group"], "date": sample_pdf["date"], "pred_scaled": pd.Series(out).where(ok, None)})

    return s.groupBy("group").cogroup(t.groupBy("group")).applyInPandas(run, schema)
