"""DataFrame -> DataFrame operators keyed by symbol: cleaning, returns, backtests, indicators, features, metrics, news, sentiment and ticks."""
