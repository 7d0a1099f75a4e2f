"""Every SQL-stated query against its DuckDB result, on the sf0.01 tables and
on the small tables with nulls, repeats and repeated keys."""

import pytest

from marketflow.plans import backtest, bars, forecasting, indicators, news
from tests.oracle import check_against_sql

CASES = [
    (backtest.load_scores, backtest.CLEAN_SCORES_SQL, ["symbol", "date"]),
    (backtest.threshold_signal, backtest.THRESHOLD_SIGNAL_SQL, ["symbol", "date"]),
    (backtest.previous_signal, backtest.PREVIOUS_SIGNAL_SQL, ["symbol", "date"]),
    (backtest.strategy_return, backtest.STRATEGY_RETURN_SQL, ["symbol", "date"]),
    (backtest.backtest_fixed_thresholds, backtest.SHARPE_AT_FIXED_THRESHOLDS_SQL, ["symbol"]),
    (backtest.backtest_with_costs, backtest.NET_OF_COSTS_SHARPE_SQL, ["symbol"]),
    (backtest.sharpe_surface, backtest.SHARPE_SURFACE_SQL, ["symbol", "upper", "lower"]),
    (backtest.valid_candidates, backtest.VALID_CANDIDATES_SQL, ["symbol", "upper", "lower"]),
    (backtest.threshold_search_best, backtest.BEST_THRESHOLD_PAIR_SQL, ["symbol"]),
    (backtest.threshold_holdout, backtest.THRESHOLD_HOLDOUT_SQL, ["symbol"]),
    (backtest.portfolio_backtest, backtest.PORTFOLIO_SQL, ["date"]),
    (bars.load_bars, bars.LOAD_BARS_SQL, None),
    (bars.clean_bars, bars.CLEAN_BARS_SQL, ["symbol", "date"]),
    (bars.close_series, bars.CLOSE_SERIES_SQL, ["symbol", "date"]),
    (bars.date_range, bars.TRAILING_MONTH_SQL, ["symbol", "date"]),
    (bars.first_rows, bars.FIRST_FIVE_BARS_SQL, ["symbol", "rank"]),
    (bars.profile_bars, bars.BARS_PROFILE_SQL, ["symbol"]),
    (bars.market_return, bars.MARKET_RETURN_SQL, ["symbol", "date"]),
    (bars.pct_change, bars.PCT_CHANGE_SQL, ["symbol", "date"]),
    (bars.return_stats, bars.RETURN_STATS_SQL, ["symbol"]),
    (bars.sharpe_ratio, bars.BUY_AND_HOLD_SHARPE_SQL, ["symbol"]),
    (bars.annualized_volatility, bars.ANNUALIZED_VOLATILITY_SQL, ["symbol"]),
    (bars.rolling_volatility, bars.ROLLING_VOLATILITY_SQL, ["symbol", "date"]),
    (bars.rolling_sharpe, bars.ROLLING_SHARPE_SQL, ["symbol", "date"]),
    (bars.max_drawdown, bars.MAX_DRAWDOWN_SQL, ["symbol"]),
    (indicators.rsi_simple, indicators.RSI_SIMPLE_SQL, ["symbol", "date"]),
    (indicators.rsi_wilder, indicators.RSI_WILDER_SQL, ["symbol", "date"]),
    (indicators.rsi_zone, indicators.RSI_ZONE_SQL, ["symbol", "date"]),
    (indicators.moving_averages, indicators.MOVING_AVERAGES_SQL, ["symbol", "date"]),
    (indicators.crossover_signals, indicators.CROSSOVER_SIGNALS_SQL, ["symbol", "date"]),
    (indicators.price_rsi_table, indicators.PRICE_RSI_TABLE_SQL, ["symbol", "date"]),
    (indicators.rsi_strategy_sharpe, indicators.RSI_STRATEGY_SHARPE_SQL, ["symbol"]),
    (indicators.fundamentals_asof, indicators.FUNDAMENTALS_ASOF_SQL, ["symbol", "report_date"]),
    (indicators.pe_ratio, indicators.PE_RATIO_SQL, ["symbol", "date"]),
    (indicators.pb_ratio, indicators.PB_RATIO_SQL, ["symbol", "date"]),
    (indicators.valuation_summary, indicators.VALUATION_SNAPSHOT_SQL, ["symbol"]),
    (forecasting.minmax_fit, forecasting.MINMAX_FIT_SQL, ["symbol"]),
    (forecasting.minmax_scale, forecasting.MINMAX_SCALE_SQL, ["symbol", "date"]),
    (forecasting.minmax_invert, forecasting.MINMAX_INVERT_SQL, ["symbol", "date"]),
    (forecasting.sequences, forecasting.SEQUENCES_SQL, ["symbol", "date"]),
    (forecasting.time_split, forecasting.TIME_SPLIT_SQL, ["symbol", "date"]),
    (forecasting.build_forecast_samples, forecasting.FORECAST_SAMPLES_SQL, ["symbol", "date"]),
    (forecasting.profile_samples, forecasting.SAMPLES_PROFILE_SQL, ["symbol", "split"]),
    (forecasting.rmse, forecasting.PREVIOUS_CLOSE_RMSE_SQL, ["symbol", "split"]),
    (forecasting.mse_loss, forecasting.PREVIOUS_CLOSE_MSE_SQL, ["symbol", "split"]),
    (forecasting.direction_label, forecasting.DIRECTION_LABEL_SQL, ["symbol", "date"]),
    (forecasting.build_direction_samples, forecasting.DIRECTION_SAMPLES_SQL, ["symbol", "date"]),
    (forecasting.class_weight, forecasting.CLASS_WEIGHT_SQL, ["symbol"]),
    (forecasting.binary_label, forecasting.BINARY_LABEL_SQL, ["symbol", "date"]),
    (forecasting.classified, forecasting.CLASSIFIED_SQL, ["symbol", "date"]),
    (forecasting.confusion_matrix, forecasting.CONFUSION_MATRIX_SQL, ["symbol", "label", "prediction"]),
    (forecasting.classification_metrics, forecasting.CLASSIFICATION_METRICS_SQL, ["symbol"]),
    (forecasting.log_loss, forecasting.LOG_LOSS_SQL, ["symbol"]),
    (forecasting.direction_timeline, forecasting.DIRECTION_TIMELINE_SQL, ["symbol", "date"]),
    (news.scan_news, news.SCAN_NEWS_SQL, ["fetch_id", "pos"]),
    (news.dedupe_articles, news.DEDUPE_ARTICLES_SQL, ["symbol", "url"]),
    (news.published_date, news.PUBLISHED_DATE_SQL, ["symbol", "url"]),
    (news.article_text, news.ARTICLE_TEXT_SQL, ["symbol", "url"]),
    (news.filter_news, news.FILTER_NEWS_SQL, ["symbol", "url"]),
    (news.top_articles, news.TOP_ARTICLES_SQL, ["symbol", "url"]),
    (news.daily_sentiment, news.DAILY_SENTIMENT_SQL, ["symbol", "date"]),
    (news.join_sentiment, news.JOIN_SENTIMENT_SQL, ["symbol", "date"]),
    (news.sentiment_return_correlation, news.SENTIMENT_RETURN_CORRELATION_SQL, ["symbol"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, fn, sql, key):
    base = f"{data_root}/{folder}"
    check_against_sql(fn(spark, base), base, sql, key)
