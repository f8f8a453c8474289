"""Topic routing for candle messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_SUFFIX = "_topic"
DEFAULT_TOPIC = "default_topic"


def topic_name(symbol: Column) -> Column:
    """Lower-cased symbol plus ``_topic``; ``default_topic`` when NULL or empty.

    White space is kept, so ``'AB '`` routes to ``'ab _topic'``; symbols that
    differ only in case share a topic.
    """
    return (F.when(symbol.isNull() | (symbol == ""), F.lit(DEFAULT_TOPIC))
            .otherwise(F.concat(F.lower(symbol), F.lit(TOPIC_SUFFIX))))
