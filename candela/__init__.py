"""Market candle analytics on Spark: indicators, signals, reports and streaming jobs."""
