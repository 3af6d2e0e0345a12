"""Fetching feed responses over HTTP(S) or from ``file://`` URLs, in parallel on the executors.

The URL table is spread over tasks by a hash of ``source_id`` and each task
GETs its URLs with a timeout and bounded retries (exponential backoff on
connection errors and on 429/5xx answers). Only the responses come back as
rows; record counts are then computed by Spark from the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = (
    "source_id long, url string, http_status int, content_type string, body string, "
    "error string, attempts int, fetched_at timestamp_ntz"
)


def make_fetcher(timeout: float = 10.0, retries: int = 2, backoff: float = 0.5):
    """A mapInPandas function GETting each row's ``url``."""

    def fetch_batches(batches):
        import datetime
        import time
        import urllib.error
        import urllib.request

        import pandas as pd

        def get(url):
            attempts = 0
            last_error = None
            while True:
                attempts += 1
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        raw = resp.read()
                        status = getattr(resp, "status", None) or 200
                        ctype = resp.headers.get("Content-Type") if resp.headers else None
                        return status, ctype, raw.decode("utf-8", errors="replace"), None, attempts
                except urllib.error.HTTPError as e:
                    body = e.read().decode("utf-8", errors="replace") if e.fp else None
                    retryable = e.code == 429 or e.code >= 500
                    if not retryable or attempts > retries:
                        return e.code, e.headers.get("Content-Type") if e.headers else None, body, str(e), attempts
                    last_error = str(e)
                except Exception as e:
                    last_error = f"{type(e).__name__}: {e}"
                    if attempts > retries:
                        return None, None, None, last_error, attempts
                time.sleep(backoff * (2 ** (attempts - 1)))

        for pdf in batches:
            out = []
            for sid, url in zip(pdf["source_id"], pdf["url"]):
                status, ctype, body, error, attempts = get(url)
                out.append((sid, url, status, ctype, body, error, attempts,
                            datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(out, columns=["source_id", "url", "http_status", "content_type", "body",
                                             "error", "attempts", "fetched_at"])

    return fetch_batches


def clean_url(url) -> F.Column:
    """The URL without surrounding white space."""
    return F.trim(url)


def fetch_payloads(urls: DataFrame, timeout: float = 10.0, retries: int = 2, backoff: float = 0.5,
                   parallelism: int | None = None) -> DataFrame:
    """GET every (source_id, url) row; returns status, content type, body, error and attempts."""
    n = parallelism or max(1, urls.sparkSession.sparkContext.defaultParallelism)
    spread = urls.select("source_id", clean_url(F.col("url")).alias("url")).repartition(n, "source_id")
    return spread.mapInPandas(make_fetcher(timeout, retries, backoff), FETCH_SCHEMA)
