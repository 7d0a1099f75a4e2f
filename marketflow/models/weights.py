"""The weight table: expected tensors per architecture, checks and loading."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gate blocks per recurrent cell: GRU r, z, n; LSTM i, f, g, o; plain tanh cell.
GATES = {"gru": 3, "lstm": 4, "rnn": 1}
ARCH_CELL = {
    "gru_attention_classifier": "gru",
    "gru_classifier": "gru",
    "gru_regressor": "gru",
    "lstm_regressor": "lstm",
    "rnn_regressor": "rnn",
    "conv_gru_regressor": "gru",
}
MAX_BROADCAST_PARAMETERS = 50_000_000


def expected_tensors(specs: DataFrame) -> DataFrame:
    """Tensor names and shapes each spec implies, generated by rule.

    Recurrent layers ``k``: ``weight_ih`` is (gates x hidden, inputs of layer
    k), ``weight_hh`` (gates x hidden, hidden), two bias vectors; a linear
    head ``fc`` maps hidden to 1. Attention classifiers add the attention
    scorer and layer norm; the GRU classifier adds layer norm; the
    convolutional regressor adds its convolution and additive attention.
    """
    gates = F.when(F.col("arch").startswith("lstm"), 4).when(F.col("arch").startswith("rnn"), 1).otherwise(3)
    h = F.col("hidden_size")
    directions = F.when(F.col("bidirectional"), 2).otherwise(1)
    layer_in = F.when(F.col("k") == 0, F.col("rnn_input")).otherwise(h * F.size("ends"))
    per_layer = specs.select(
        "model_id",
        "arch",
        "hidden_size",
        gates.alias("g"),
        F.when(F.col("arch") == "conv_gru_regressor", F.lit(16)).otherwise(F.col("input_size")).alias("rnn_input"),
        F.slice(F.array(F.lit(""), F.lit("_reverse")), F.lit(1), directions).alias("ends"),
        F.explode(F.sequence(F.lit(0), F.col("num_layers") - 1)).alias("k"),
    ).withColumn("end", F.explode("ends"))
    gh = F.col("g") * h

    def row(name, *dims):
        return F.struct(name.alias("tensor"), F.array(*[d.cast("int") for d in dims]).alias("shape"))

    k = F.concat(F.col("k").cast("string"), "end")
    layer_rows = per_layer.select(
        "model_id",
        F.inline(
            F.array(
                row(F.concat(F.lit("rnn.weight_ih_l"), k), gh, layer_in),
                row(F.concat(F.lit("rnn.weight_hh_l"), k), gh, h),
                row(F.concat(F.lit("rnn.bias_ih_l"), k), gh),
                row(F.concat(F.lit("rnn.bias_hh_l"), k), gh),
            )
        ),
    )
    one = F.lit(1)
    h = h * directions
    arch = F.col("arch")
    extras = specs.select(
        "model_id",
        F.inline(
            F.filter(
                F.array(
                    F.struct(F.lit(True).alias("keep"), row(F.lit("fc.weight"), one, h).alias("t")),
                    F.struct(F.lit(True).alias("keep"), row(F.lit("fc.bias"), one).alias("t")),
                    F.struct((arch == "gru_attention_classifier").alias("keep"), row(F.lit("attention.weight"), one, h).alias("t")),
                    F.struct((arch == "gru_attention_classifier").alias("keep"), row(F.lit("attention.bias"), one).alias("t")),
                    F.struct(arch.endswith("classifier").alias("keep"), row(F.lit("layer_norm.weight"), h).alias("t")),
                    F.struct(arch.endswith("classifier").alias("keep"), row(F.lit("layer_norm.bias"), h).alias("t")),
                    F.struct((arch == "conv_gru_regressor").alias("keep"), row(F.lit("conv.weight"), F.lit(16), F.col("input_size"), F.lit(3)).alias("t")),
                    F.struct((arch == "conv_gru_regressor").alias("keep"), row(F.lit("conv.bias"), F.lit(16)).alias("t")),
                    F.struct((arch == "conv_gru_regressor").alias("keep"), row(F.lit("attention.weight"), h, F.lit(2) * h).alias("t")),
                    F.struct((arch == "conv_gru_regressor").alias("keep"), row(F.lit("attention.bias"), h).alias("t")),
                    F.struct((arch == "conv_gru_regressor").alias("keep"), row(F.lit("attention.v"), one, h).alias("t")),
                ),
                lambda e: e["keep"],
            )
        ),
    ).select("model_id", F.col("t.tensor").alias("tensor"), F.col("t.shape").alias("shape"))
    return layer_rows.unionByName(extras)


def model_weights_check(specs: DataFrame, tensors: DataFrame) -> DataFrame:
    """Per model: tensor count, parameter count, and whether the weights are
    consistent (sizes match shapes; every expected tensor present with its shape)."""
    size_ok = F.size("values") == F.aggregate("shape", F.lit(1).cast("long"), lambda acc, d: acc * d)
    stored = tensors.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("tensors"),
        F.sum(F.size("values")).cast("long").alias("parameters"),
        F.bool_and(size_ok).alias("sizes_ok"),
    )
    expected = expected_tensors(specs)
    found = expected.alias("e").join(
        tensors.select("model_id", "tensor", F.col("shape").alias("stored_shape")),
        ["model_id", "tensor"],
        "left",
    )
    shapes = found.groupBy("model_id").agg(
        F.bool_and(F.coalesce(F.col("stored_shape") == F.col("shape"), F.lit(False))).alias("shapes_ok")
    )
    return (
        specs.select("model_id")
        .join(stored, "model_id", "left")
        .join(shapes, "model_id", "left")
        .select(
            "model_id",
            F.coalesce("tensors", F.lit(0)).cast("long").alias("tensors"),
            F.coalesce("parameters", F.lit(0)).cast("long").alias("parameters"),
            F.coalesce(F.col("sizes_ok") & F.col("shapes_ok"), F.lit(False)).alias("consistent"),
        )
    )


@dataclass
class Model:
    """One model's configuration and its weights as NumPy arrays."""

    model_id: str
    arch: str
    input_size: int
    hidden_size: int
    num_layers: int
    feature_names: list[str]
    weights: dict[str, np.ndarray]

    @property
    def cell(self) -> str:
        return ARCH_CELL[self.arch]


def load_model(specs: DataFrame, tensors: DataFrame, model_id: str) -> Model:
    """Bring one model to the driver, after checking its size.

    The parameter count is aggregated first; a model above
    ``MAX_BROADCAST_PARAMETERS`` is refused rather than collected.
    """
    mine = tensors.where(F.col("model_id") == model_id)
    n = mine.agg(F.sum(F.size("values")).alias("n")).first()["n"]
    if n is None:
        raise KeyError(f"model {model_id!r} has no tensors")
    if n > MAX_BROADCAST_PARAMETERS:
        raise ValueError(f"model {model_id!r} has {n} parameters, above the broadcast limit")
    spec = specs.where(F.col("model_id") == model_id).first()
    if spec is None:
        raise KeyError(f"model {model_id!r} has no spec")
    weights = {}
    for r in mine.select("tensor", "shape", "values").collect():
        weights[r["tensor"]] = np.asarray(r["values"], dtype=np.float64).reshape(r["shape"])
    return Model(
        model_id=model_id,
        arch=spec["arch"],
        input_size=spec["input_size"],
        hidden_size=spec["hidden_size"],
        num_layers=spec["num_layers"],
        feature_names=list(spec["feature_names"]),
        weights=weights,
    )
