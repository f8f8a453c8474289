"""Candle history from the exchange's API, one call for each row of a request plan.

A plan (:func:`candela.plans.ingest.backfill_requests`) is a DataFrame, so a backfill of
many symbols and time slices is spread over tasks and never passes through
Spark's driver. The result has the columns of logged responses:
:func:`candela.plans.ingest.parse_responses` classifies them and
:func:`candela.plans.ingest.backfill_candles` expands them. Write it to a table before using it
twice; a plan that is evaluated again calls the API again.

Usage::

    plan = ingest.backfill_requests(markets, start, end)
    responses = fetch_history(plan, http_call("https://exchange.example/history"))
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.schemas import RESPONSE_SCHEMA
from candela.session import ship_package

#: Takes symbol, resolution, first and last second; returns the HTTP status and the body.
Call = Callable[[str, str, int, int], tuple[int, str | None]]
REQUEST = ["symbol", "resolution", "from_ts", "to_ts"]


def http_call(url: str, timeout: float = 30.0) -> Call:
    """Calls ``GET {url}?symbol=..&resolution=..&from=..&to=..``; a failed connection has status 0."""
    def call(symbol: str, resolution: str, from_ts: int, to_ts: int) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({"symbol": symbol, "resolution": resolution, "from": from_ts, "to": to_ts})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as refused:
            return refused.code, refused.read().decode("utf-8", errors="replace")
        except OSError as failed:
            return 0, json.dumps({"s": "error", "errmsg": str(failed)})
    return call


def fetch_history(requests: DataFrame, call: Call, tasks: int = 16) -> DataFrame:
    """The response to each request. ``tasks`` is how many calls are under way at once, at most."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            answers = [(*call(r.symbol, r.resolution, int(r.from_ts), int(r.to_ts)), pd.Timestamp.now("UTC"))
                       for r in part.itertuples(index=False)]
            yield part.assign(**{name: [a[i] for a in answers] for i, name in enumerate(["http_status", "body", "fetched_at"])})

    ship_package(requests.sparkSession)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESPONSE_SCHEMA if f.name != "response_id")
    fetched = requests.select(*REQUEST).repartition(tasks).mapInPandas(run, kinds)
    return fetched.select(F.monotonically_increasing_id().alias("response_id"), "*")
