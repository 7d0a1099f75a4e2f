"""Model inputs: per-symbol scaling, sliding samples and time-ordered splits.

Samples are built with window frames over each symbol's rows, so a sample
never crosses symbols and no row is looked up through the driver. Windows
are partitioned by symbol; a symbol's daily history is bounded by the
trading calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def minmax_fit(bars: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "close") -> DataFrame:
    """Per-series range of ``value``: the fitted scaler (lo, hi)."""
    return bars.groupBy(*keys).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))


def _span():
    span = F.col("hi") - F.col("lo")
    return F.when(span == 0, F.lit(1.0)).otherwise(span)


def scale_column(value: str = "close"):
    """``2 (x - lo) / span - 1`` with a zero span read as 1."""
    return F.lit(2.0) * (F.col(value) - F.col("lo")) / _span() - F.lit(1.0)


def invert_column(scaled: str | object = "scaled"):
    """``(z + 1) / 2 * span + lo``, unclipped."""
    z = F.col(scaled) if isinstance(scaled, str) else scaled
    return (z + F.lit(1.0)) / F.lit(2.0) * _span() + F.col("lo")


def minmax_scale(bars: DataFrame, scaler: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", value: str = "close") -> DataFrame:
    """Each row's value scaled to [-1, 1] with its series' range."""
    return bars.join(scaler, list(keys)).select(*keys, order, value, scale_column(value).alias("scaled"))


def minmax_invert(scaled: DataFrame, scaler: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Scaled values mapped back to price units with the series' range."""
    return scaled.join(scaler, list(keys)).select(*keys, order, "scaled", invert_column("scaled").alias("restored"))


def _steps(frame, value: str):
    # Each step is wrapped in an array, so collect_list never skips a NULL
    # scalar silently; a sample with a missing step is rejected by its size.
    return F.collect_list(F.array(F.col(value).cast("float"))).over(frame)


def with_forecast_steps(
    scaled: DataFrame,
    lookback: int = 20,
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
    value: str = "scaled",
    include_last: bool = False,
) -> DataFrame:
    """Add ``x`` (the ``lookback - 1`` previous values), ``y`` and ``is_sample``.

    Every row is kept; ``is_sample`` marks the rows that are forecasting
    samples: at least ``lookback - 1`` earlier rows and a later row. With
    ``include_last`` the series' last row is a target too.
    """
    steps = lookback - 1
    w = _w(keys, order)
    frame = w.rowsBetween(-steps, -1)
    with_x = scaled.withColumn("x", _steps(frame, value)).withColumn("y", F.col(value).cast("float"))
    flag = (F.row_number().over(w) > steps) & (F.lit(include_last) | F.lead(value).over(w).isNotNull()) & (F.size("x") == steps)
    return with_x.withColumn("is_sample", flag)


def forecast_samples(
    scaled: DataFrame,
    lookback: int = 20,
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
    value: str = "scaled",
    extra: Sequence[str] = (),
    include_last: bool = False,
) -> DataFrame:
    """Sliding samples: ``lookback - 1`` inputs and the next value as target.

    A series of N rows gives ``N - lookback`` samples; the target of sample
    ``i`` is row ``i + lookback - 1``. The series' last row is only used with
    ``include_last``, which gives one sample more.
    ``extra`` columns of the target row are carried along.
    """
    steps = with_forecast_steps(scaled, lookback, keys, order, value, include_last)
    return steps.where(F.col("is_sample")).select(*keys, order, *extra, "x", "y")


def with_split(df: DataFrame, test: float = 0.2, gap: int = 0, flag: str | None = None, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Add ``split`` over the rows marked by ``flag`` (all rows when None).

    The last ``round(test * M)`` of a series' M marked rows are 'test'; the
    ``gap`` rows before them 'gap'; the rest 'train'. Unmarked rows get NULL.
    """
    marked = F.lit(1) if flag is None else F.col(flag).cast("int")
    m = F.sum(marked).over(Window.partitionBy(*keys))
    k = F.sum(marked).over(_w(keys, order).rowsBetween(Window.unboundedPreceding, 0))
    first_test = m - F.round(m * F.lit(test)).cast("long") + 1
    split = (
        F.when(k >= first_test, F.lit("test"))
        .when(k >= first_test - F.lit(gap), F.lit("gap"))
        .otherwise(F.lit("train"))
    )
    return df.withColumn("split", split if flag is None else F.when(F.col(flag), split))


def time_split(samples: DataFrame, test: float = 0.2, gap: int = 0, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Mark the last ``round(test * M)`` samples of each series 'test'.

    With ``gap > 0`` the ``gap`` samples just before the test block are
    'gap' (their labels overlap the test period); the rest are 'train'.
    """
    return with_split(samples, test, gap, None, keys, order)


def direction_samples(
    scaled_labelled: DataFrame,
    steps: int = 19,
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
    value: str = "scaled",
) -> DataFrame:
    """Samples whose ``steps`` inputs end today, for rows that carry a label."""
    w = _w(keys, order)
    frame = w.rowsBetween(1 - steps, 0)
    rows = scaled_labelled.select(
        *keys,
        order,
        "label",
        _steps(frame, value).alias("x"),
        F.row_number().over(w).alias("_pos"),
    )
    return rows.where(F.col("label").isNotNull() & (F.col("_pos") >= steps) & (F.size("x") == steps)).select(
        *keys, order, "x", "label"
    )


def profile_samples(samples: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Row counts and shapes per series and split, checked before training."""
    return samples.groupBy(*keys, "split").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max(F.size("x")).cast("int").alias("steps"),
        F.max(F.size(F.element_at("x", 1))).cast("int").alias("width"),
        F.count_if(F.col("y").isNull()).alias("null_y"),
    )


def with_train_range(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", value: str = "close") -> DataFrame:
    """Add ``lo`` and ``hi`` of the rows up to the series' last one whose ``split`` is 'train'.

    The test period stays unseen, so its scaled values may leave [-1, 1].
    Series without a 'train' row get NULLs.
    """
    whole = Window.partitionBy(*keys)
    seen = F.when(F.col(order) <= F.col("_last_train"), F.col(value))
    with_last = df.withColumn("_last_train", F.max(F.when(F.col("split") == "train", F.col(order))).over(whole))
    return with_last.withColumn("lo", F.min(seen).over(whole)).withColumn("hi", F.max(seen).over(whole)).drop("_last_train")


def with_range(df: DataFrame, keys: Sequence[str] = ("symbol",), value: str = "close") -> DataFrame:
    """Add the series' ``lo`` and ``hi`` as window aggregates.

    Equivalent to joining :func:`minmax_fit`, but it reuses the partitioning
    of the ordered windows that follow, so sample building shuffles once.
    """
    whole = Window.partitionBy(*keys)
    return df.withColumn("lo", F.min(value).over(whole)).withColumn("hi", F.max(value).over(whole))
