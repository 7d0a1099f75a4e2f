"""Physical plans: filters reach the scan, windows are partitioned, and the
batch backtest and indicators stay in the JVM."""

from marketflow.plans import backtest, bars, indicators, news


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_filters_reach_the_scan(spark, sf001):
    text = plan_text(bars.load_bars(spark, sf001))
    assert "PushedFilters" in text and "In(symbol" in text and "GreaterThanOrEqual(date" in text


def test_surface_is_jvm_only_with_partitioned_windows(spark, sf001):
    text = plan_text(backtest.threshold_search_best(spark, sf001))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "SinglePartition" not in text


def test_indicators_use_no_python(spark, sf001):
    for df in (indicators.valuation_summary(spark, sf001), indicators.crossover_signals(spark, sf001), news.top_articles(spark, sf001)):
        text = plan_text(df)
        assert "EvalPython" not in text and "SinglePartition" not in text


def test_scan_prunes_columns(spark, sf001):
    text = plan_text(bars.close_series(spark, sf001))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.startswith("struct<symbol:string,date:date,close:double,ingested_at:timestamp>")


def _lazy_jobs():
    from marketflow.plans import backtest, bars, forecasting, indicators, models, news

    return [
        backtest.load_scores, backtest.threshold_signal, backtest.previous_signal, backtest.strategy_return,
        backtest.sharpe_surface, backtest.valid_candidates, backtest.threshold_search_best, backtest.format_metrics,
        bars.load_bars, bars.close_series, bars.date_range, bars.first_rows, bars.profile_bars, bars.market_return,
        bars.pct_change, bars.return_stats, bars.sharpe_ratio, bars.annualized_volatility, bars.rolling_volatility,
        bars.rolling_sharpe, bars.max_drawdown, bars.quarantined_bars,
        indicators.rsi_simple, indicators.rsi_wilder, indicators.rsi_zone, indicators.moving_averages,
        indicators.crossover_signals, indicators.price_rsi_table, indicators.fundamentals_asof, indicators.pe_ratio,
        indicators.pb_ratio, indicators.valuation_summary,
        forecasting.minmax_fit, forecasting.minmax_scale, forecasting.minmax_invert, forecasting.sequences,
        forecasting.time_split, forecasting.direction_label, forecasting.profile_samples, forecasting.rmse,
        forecasting.mse_loss, forecasting.binary_label, forecasting.classified, forecasting.confusion_matrix,
        forecasting.classification_metrics, forecasting.class_weight, forecasting.log_loss, forecasting.direction_timeline,
        models.model_weights_check, models.predict_regressor, models.saved_model_rmse, models.prediction_timeline,
        models.compare_models,
        news.scan_news, news.dedupe_articles, news.published_date, news.article_text, news.filter_news,
        news.top_articles, news.score_sentiment, news.daily_sentiment, news.join_sentiment, news.news_sentiment_daily,
    ]


def test_no_row_at_a_time_python_and_no_global_windows(spark, sf001):
    for job in _lazy_jobs():
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text, job.__name__
        assert "SinglePartition" not in text, job.__name__
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__
