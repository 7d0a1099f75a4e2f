"""Minute bars from ticks, in batch and from the stream's final events."""

import pandas as pd

from marketflow.operators.ticks import minute_bars

SCHEMA = "event_id long, symbol string, ts timestamp, open double, high double, low double, close double, volume double"


def test_missing_fields_are_skipped_and_order_is_by_time(spark):
    at = [pd.Timestamp(f"2024-12-02 15:00:{s}").to_pydatetime() for s in ("59", "01", "01")]
    rows = [(1, "A", at[0], 9.0, None, None, 4.0, None), (3, "A", at[1], 7.0, 8.0, 2.0, 5.0, 10.0),
            (2, "A", at[2], None, 6.0, 3.0, 6.0, 5.0)]
    bar = minute_bars(spark.createDataFrame(rows, SCHEMA)).drop("minute").first()
    assert tuple(bar) == ("A", 7.0, 8.0, 2.0, 4.0, 15.0, 3)
