"""Technical indicators and valuation ratios over clean daily bars.

Windows are partitioned by symbol and ordered by date; frames count rows,
not calendar days. Every indicator is a built-in window expression;
recursions such as Wilder's smoothing are sums with decaying weights
(:func:`decayed_sum`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.columns import safe_ratio, utc_date


def _w(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def _gain_loss(keys: Sequence[str], order: str, price: str):
    change = F.col(price) - F.lag(price).over(_w(keys, order))
    # greatest() skips NULLs, so guard the first row explicitly.
    gain = F.when(change.isNotNull(), F.greatest(change, F.lit(0.0)))
    loss = F.when(change.isNotNull(), F.greatest(-change, F.lit(0.0)))
    return gain, loss


def with_rsi_simple(bars: DataFrame, period: int = 14, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """Add ``rsi``: simple means of the last ``period`` gains and losses.

    NULL until ``period`` changes exist and when gains and losses are both 0.
    """
    gain, loss = _gain_loss(keys, order, price)
    frame = _w(keys, order).rowsBetween(1 - period, 0)
    with_moves = bars.withColumn("_gain", gain).withColumn("_loss", loss)
    g = F.avg("_gain").over(frame)
    lo = F.avg("_loss").over(frame)
    full = F.count("_gain").over(frame) == period
    rsi = F.when(full & ((g + lo) > 0), F.lit(100.0) * g / (g + lo))
    return with_moves.withColumn("rsi", rsi).drop("_gain", "_loss")


def rsi_simple(bars: DataFrame, period: int = 14, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """Series keys, date, price and the simple RSI."""
    return with_rsi_simple(bars.select(*keys, order, price), period, keys, order, price)


BLOCK_ROWS = 64


def decayed_sum(rows: DataFrame, name: str, value: Column, decay: float, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Add ``name``: the recursion ``s = decay * s_before + value`` along each series, from 0.

    Each step is an affine map of the sum before it. The maps of 64 rows are
    composed by one running sum; the ends of the earlier blocks then give
    what a block starts from. Weights within a block stay in range for any
    ``decay`` above 0.0001, and no value may be NULL.
    """
    at = F.col("_at") % BLOCK_ROWS
    placed = rows.withColumn("_value", value).withColumn("_at", F.row_number().over(_w(keys, order)) - 1)
    block = Window.partitionBy(*keys, F.floor(F.col("_at") / BLOCK_ROWS)).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    within = F.sum(F.col("_value") * F.pow(F.lit(decay), -at)).over(block) * F.pow(F.lit(decay), at)
    ends = F.collect_list(F.when(at == BLOCK_ROWS - 1, F.col("_within"))).over(_w(keys, "_at").rowsBetween(Window.unboundedPreceding, -1))
    before = F.aggregate(ends, F.lit(0.0), lambda total, end: total * F.lit(decay**BLOCK_ROWS) + end)
    summed = placed.withColumn("_within", within).withColumn(name, F.col("_within") + before * F.pow(F.lit(decay), at + 1))
    return summed.drop("_value", "_at", "_within")


def exponential_mean(rows: DataFrame, name: str, value: str, span: int, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Add ``name``: the first value, then ``before + 2 / (span + 1) * (value - before)``."""
    alpha = 2.0 / (span + 1)
    first = F.row_number().over(_w(keys, order)) == 1
    return decayed_sum(rows, name, F.when(first, F.col(value)).otherwise(F.lit(alpha) * F.col(value)), 1.0 - alpha, keys, order)


def rsi_wilder(bars: DataFrame, period: int = 14, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """RSI with Wilder's smoothing, seeded by the simple mean of the first ``period`` (2 or more) changes."""
    gain, loss = _gain_loss(keys, order, price)
    moves = bars.select(*keys, order, price).withColumn("_gain", gain).withColumn("_loss", loss).withColumn(
        "_changes", F.row_number().over(_w(keys, order)) - 1)
    for move in ("_gain", "_loss"):
        seed = F.avg(move).over(_w(keys, order).rowsBetween(1 - period, 0))
        new = F.when(F.col("_changes") < period, 0.0).when(F.col("_changes") == period, seed).otherwise(F.col(move) / period)
        moves = decayed_sum(moves, f"{move}_mean", new, (period - 1) / period, keys, order)
    total = F.col("_gain_mean") + F.col("_loss_mean")
    rsi = F.when((F.col("_changes") >= period) & (total > 0), F.lit(100.0) * F.col("_gain_mean") / total)
    return moves.select(*keys, order, price, rsi.alias("rsi"))


def bar_features(bars: DataFrame, horizon: int = 5, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """The live model's inputs and its target from daily bars (open, high, low, close, volume), one row per bar.

    Means over k bars are NULL until there are k. ``target`` tells whether
    the close ``horizon`` bars later is higher; NULL where it isn't known.
    """
    w = _w(keys, order)

    def last(function, value: str | Column, n: int) -> Column:
        frame = w.rowsBetween(1 - n, 0)
        return F.when(F.count(value).over(frame) == n, function(value).over(frame))

    before = F.lag("close").over(w)
    # greatest() skips NULLs, so the high and low are asked for first.
    true_range = F.when(F.col("high").isNotNull() & F.col("low").isNotNull() & before.isNotNull(), F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - before), F.abs(F.col("low") - before)))
    direction = F.coalesce(F.signum(F.col("close") - before), F.lit(0.0))
    rows = with_rsi_simple(bars, 14, keys, order).withColumnRenamed("rsi", "rsi_14")
    for span in (12, 26):
        rows = exponential_mean(rows, f"ema_{span}", "close", span, keys, order)
    rows = rows.withColumn("_range", true_range).withColumn(
        "_volume", direction * F.coalesce(F.col("volume"), F.lit(0))).withColumn("_obv", F.sum("_volume").over(w))
    ahead = F.lead("close", horizon).over(w)
    return rows.select(
        *keys, order, "open", "high", "low", "close", "volume",
        last(F.avg, "close", 5).alias("sma_5"), last(F.avg, "close", 20).alias("sma_20"), "ema_12", "ema_26", "rsi_14",
        (F.col("ema_12") - F.col("ema_26")).alias("macd"),
        (4 * last(F.stddev_pop, "close", 20) / last(F.avg, "close", 20)).alias("bb_width"),
        last(F.avg, "_range", 14).alias("atr_14"),
        safe_ratio(F.col("_obv") - last(F.avg, "_obv", 20), last(F.stddev_samp, "_obv", 20)).alias("obv_z"),
        F.coalesce(F.col("close") / before - 1, F.lit(0.0)).alias("return"),
        F.when(ahead.isNotNull(), (ahead > F.col("close")).cast("int")).alias("target"))


def zone_column(high: float = 70.0, low: float = 30.0, rsi: str = "rsi"):
    """'overbought' above ``high``, 'oversold' below ``low``, else 'neutral'; NULL stays NULL."""
    r = F.col(rsi)
    return F.when(r > high, "overbought").when(r < low, "oversold").when(r.isNotNull(), "neutral")


def rsi_zone(rsi: DataFrame, high: float = 70.0, low: float = 30.0, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Zone and implied action: sell when overbought, buy when oversold, else hold."""
    r = F.col("rsi")
    action = F.when(r > high, "sell").when(r < low, "buy").when(r.isNotNull(), "hold")
    return rsi.select(*keys, order, "rsi", zone_column(high, low).alias("zone"), action.alias("action"))


def moving_averages(bars: DataFrame, fast: int = 20, slow: int = 50, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """Trailing means over ``fast`` and ``slow`` rows; NULL until the frame is full."""

    def sma(n: int):
        frame = _w(keys, order).rowsBetween(1 - n, 0)
        return F.when(F.count(price).over(frame) == n, F.avg(price).over(frame))

    return bars.select(*keys, order, price, sma(fast).alias("sma_fast"), sma(slow).alias("sma_slow"))


def crossover_signals(averages: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Rows where the fast mean crosses the slow one: 'buy' upward, 'sell' downward."""
    d = F.col("sma_fast") - F.col("sma_slow")
    prev = F.lag(d).over(_w(keys, order))
    signal = F.when((d > 0) & (prev <= 0), "buy").when((d < 0) & (prev >= 0), "sell")
    return (
        averages.select(*keys, order, "sma_fast", "sma_slow", signal.alias("signal"))
        .where(F.col("signal").isNotNull())
    )


def forward_return(bars: DataFrame, horizon: int = 5, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """Return from this row's close to the close ``horizon`` rows later."""
    ahead = F.lead(price, horizon).over(_w(keys, order))
    return bars.withColumn("fwd_return", safe_ratio(ahead, F.col(price)) - F.lit(1.0))


def direction_label(bars: DataFrame, horizon: int = 5, keys: Sequence[str] = ("symbol",), order: str = "date", price: str = "close") -> DataFrame:
    """1 when the close ``horizon`` rows later is higher, else 0.

    The last ``horizon`` rows of a series have no label and are dropped.
    """
    ahead = F.lead(price, horizon).over(_w(keys, order))
    return (
        bars.select(*keys, order, price, ahead.alias("ahead"))
        .where(F.col("ahead").isNotNull())
        .select(*keys, order, (F.col("ahead") > F.col(price)).cast("int").alias("label"))
    )


def known_filings(bars: DataFrame, fundamentals: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """As-of lookup: for every bar, the filing known on its date.

    A filing is known from the UTC date of its ``filed_at``. Among known
    filings the greatest ``report_date`` wins, then the latest ``filed_at``
    (so a restatement counts only from its own filing date). Bars and
    filings are unioned per symbol and a running ``max`` of the filing key
    carries the winner forward; filings sort before bars on the same day.
    This is one shuffle by symbol and no join.
    """
    filing = F.struct(
        F.col("report_date"),
        F.col("filed_at"),
        F.col("eps"),
        F.col("book_value_per_share"),
    )
    events = fundamentals.select(
        *keys,
        utc_date("filed_at").alias("date"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("double").alias("close"),
        filing.alias("filing"),
    )
    bar_rows = bars.select(
        *keys,
        "date",
        F.lit(1).alias("kind"),
        "close",
        F.lit(None).cast(events.schema["filing"].dataType).alias("filing"),
    )
    w = Window.partitionBy(*keys).orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.unionByName(bar_rows)
        .withColumn("known", F.max("filing").over(w))
        .where(F.col("kind") == 1)
        .select(
            *keys,
            "date",
            "close",
            F.col("known.eps").alias("eps"),
            F.col("known.book_value_per_share").alias("book_value_per_share"),
        )
    )


def pe_ratio(known: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Close over earnings per share of the known filing; NULL unless eps > 0."""
    eps = F.col("eps")
    return known.select(*keys, "date", "close", "eps", F.when(eps > 0, F.col("close") / eps).alias("pe"))


def pb_ratio(known: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Close over book value per share of the known filing; NULL unless it is > 0."""
    bv = F.col("book_value_per_share")
    return known.select(*keys, "date", "close", "book_value_per_share", F.when(bv > 0, F.col("close") / bv).alias("pb"))


def valuation_label(
    rsi: str = "rsi",
    pe: str = "pe",
    pb: str = "pb",
    rich=(70.0, 30.0, 5.0),
    cheap=(30.0, 10.0, 1.0),
):
    """'Overpriced' when two rich tests hold, 'Underpriced' for two cheap ones, else 'Fair'.

    Rich: rsi > 70, pe > 30, pb > 5. Cheap: rsi < 30, 0 < pe < 10, pb < 1.
    A NULL input fails its tests.
    """

    def hit(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    r, e, b = F.col(rsi), F.col(pe), F.col(pb)
    rich_n = hit(r > rich[0]) + hit(e > rich[1]) + hit(b > rich[2])
    cheap_n = hit(r < cheap[0]) + hit((e > 0) & (e < cheap[1])) + hit(b < cheap[2])
    return F.when(rich_n >= 2, "Overpriced").when(cheap_n >= 2, "Underpriced").otherwise("Fair")


def rsi_rule_returns(
    bars: DataFrame,
    period: int = 14,
    high: float = 70.0,
    low: float = 30.0,
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
    price: str = "close",
) -> DataFrame:
    """Daily returns of trading the RSI zones.

    Position +1 after an oversold day (buy), -1 after an overbought day
    (sell), else flat; like the threshold rule, a day earns the market return
    times the previous row's position, so no day trades on its own close.
    """
    with_rsi = with_rsi_simple(bars.select(*keys, order, price), period, keys, order, price)
    r = F.col("rsi")
    position = F.when(r < low, F.lit(1)).when(r > high, F.lit(-1)).otherwise(F.lit(0))
    w = _w(keys, order)
    market = safe_ratio(F.col(price), F.lag(price).over(w)) - F.lit(1.0)
    return with_rsi.withColumn("position", position).select(
        *keys, order, (market * F.lag("position").over(w)).alias("strategy_return")
    )
