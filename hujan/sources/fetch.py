"""Fetch daily observations from a remote weather archive, in parallel.

The request plan (one row per station and day range, see
``hujan.operators.stations.request_plan``) is a DataFrame; ``fetch_archive``
spreads it over a fixed number of tasks (the cap on concurrent requests to
the archive) and each task sends its requests through a transport, returning
rows shaped like the saved ``archive_responses`` table. Nothing passes
through the driver: requests and bodies stay in executors, and the result is
normally written straight to the saved-responses table, then loaded by
``hujan.plans.loads``.

A transport is any picklable callable ``(params: dict) -> (status, body)``;
a timeout yields ``(None, None)``. ``HttpTransport`` calls a real endpoint;
tests pass a fake one.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hujan.plans.lineage import checkpointed
from hujan.schemas import ARCHIVE_RESPONSES

Transport = Callable[[dict], tuple]


class HttpTransport:
    """GET ``base_url`` with the request parameters; one attempt, no retry."""

    def __init__(self, base_url: str, timeout_s: float = 30.0):
        self.base_url = base_url
        self.timeout_s = timeout_s

    def __call__(self, params: dict) -> tuple:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (TimeoutError, urllib.error.URLError):
            return None, None


def _fetch_partition(transport: Transport, fetch_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                params = {"latitude": r.latitude, "longitude": r.longitude, "start_date": r.start_date,
                          "end_date": r.end_date, "daily": r.daily, "timezone": r.timezone}
                requested = dt.datetime.now(dt.timezone.utc)
                status, body = transport(params)
                out.append({"response_id": (fetch_id << 32) + int(r.entry_no), "fetch_id": fetch_id, "city_name": r.city_name,
                            "latitude": r.latitude, "longitude": r.longitude, "start_date": r.start_date,
                            "end_date": r.end_date, "timezone": r.timezone, "requested_at": requested,
                            "status_code": status, "body": body})
            yield pd.DataFrame(out, columns=[f.name for f in ARCHIVE_RESPONSES.fields])
    return run


def fetch_archive(requests: DataFrame, transport: Transport, fetch_id: int,
                  max_concurrent: int = 8) -> DataFrame:
    """Send every planned request once and return the responses as rows.

    ``max_concurrent`` tasks run the requests, which bounds the load on the
    remote archive whatever the cluster size. ``response_id`` joins the fetch
    and the plan entry, so it is unique over all fetches. The responses are
    saved before they are returned: reading them again sends nothing.
    """
    spread = requests.repartition(max_concurrent, F.col("entry_no"))
    return checkpointed(spread.mapInPandas(_fetch_partition(transport, fetch_id), ARCHIVE_RESPONSES))


def replay_archive(requests: DataFrame, saved: DataFrame, fetch_id: int) -> DataFrame:
    """Answer planned requests from saved responses instead of the network, as rows like ``fetch_archive``'s.

    A request gets the latest saved response for its coordinates and day range.
    One that was never saved fails like a request to an unknown address, with
    status 404, so that a load of the fetch can't pass over it.
    """
    place = ["latitude", "longitude", "start_date", "end_date"]
    latest = saved.groupBy(*place).agg(
        F.max_by(F.struct("requested_at", "status_code", "body"), F.struct("requested_at", "response_id")).alias("answer"))
    unsaved = F.col("answer").isNull()
    return requests.join(latest, place, "left").select(
        (F.lit(fetch_id << 32) + F.col("entry_no")).alias("response_id"), F.lit(fetch_id).cast("long").alias("fetch_id"),
        "city_name", *place, "timezone", F.coalesce("answer.requested_at", F.current_timestamp()).alias("requested_at"),
        F.when(unsaved, F.lit(404)).otherwise(F.col("answer.status_code")).alias("status_code"),
        F.when(unsaved, F.lit('{"error": true, "reason": "not saved"}')).otherwise(F.col("answer.body")).alias("body"))


def replay_transport(bodies: dict) -> Transport:
    """A transport answering from saved bodies keyed by (latitude, longitude, start_date, end_date)."""
    def answer(params: dict) -> tuple:
        key = (params["latitude"], params["longitude"], params["start_date"], params["end_date"])
        return bodies.get(key, (404, json.dumps({"error": True, "reason": "not saved"})))
    return answer
