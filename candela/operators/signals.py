"""BUY / SELL / HOLD labels from indicator levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUY, SELL, HOLD = "BUY", "SELL", "HOLD"
OVERBOUGHT = 70.0
OVERSOLD = 30.0


def trade_signal(sma: Column, ema: Column, rsi: Column,
                 overbought: float = OVERBOUGHT, oversold: float = OVERSOLD) -> Column:
    """HOLD if any input is NULL; BUY if SMA > EMA and RSI < overbought;
    SELL if SMA < EMA and RSI > oversold; else HOLD.

    Comparisons are strict and test levels, not crossings: BUY repeats while
    its condition holds.
    """
    missing = sma.isNull() | ema.isNull() | rsi.isNull()
    return (F.when(missing, F.lit(HOLD))
            .when((sma > ema) & (rsi < overbought), F.lit(BUY))
            .when((sma < ema) & (rsi > oversold), F.lit(SELL))
            .otherwise(F.lit(HOLD)))
