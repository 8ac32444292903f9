"""Per-row enrichment from an external service, with bounded concurrency.

Spark has no asynchronous operator, so each task runs a small thread pool
over its Arrow batches: at most ``capacity`` requests are in flight per
task, each with a ``timeout``; results are emitted in completion order
(unordered).  A response without a body yields no row; an I/O error fails
the task (and, after Spark's task retries, the job).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator


class HttpClient:
    """Minimal HTTP GET client: ``fetch(url) -> body text`` or None for an empty body."""

    def __init__(self, base_url: str = "", timeout: float = 1.0):
        self.base_url = base_url
        self.timeout = timeout

    def fetch(self, url: str):
        import urllib.request

        with urllib.request.urlopen(self.base_url + url, timeout=self.timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
        return body or None

    def close(self) -> None:
        return None


def enrich_async(
    df,
    request_col: str,
    client_factory: Callable[[], object],
    schema: str,
    body_col: str = "body",
    timeout: float = 1.0,
    capacity: int = 100,
    retries: int = 0,
    retry_delay: float = 0.1,
):
    """Add ``body_col`` fetched for each row's ``request_col``; rows without a body are dropped.

    ``client_factory()`` builds one client per task (``fetch(request)`` and
    ``close()``); it must be picklable.  ``schema`` is the output schema:
    the input columns plus ``body_col``.
    """

    def run(batches: Iterator) -> Iterator:
        from concurrent.futures import ThreadPoolExecutor, as_completed

        import pandas as pd

        client = client_factory()

        def call(request):
            attempt = 0
            while True:
                try:
                    return client.fetch(request)
                except Exception:
                    if attempt >= retries:
                        raise
                    attempt += 1
                    time.sleep(retry_delay)

        try:
            with ThreadPoolExecutor(max_workers=capacity) as pool:
                for pdf in batches:
                    requests = pdf[request_col].tolist()
                    futures = {pool.submit(call, r): i for i, r in enumerate(requests)}
                    done_rows, bodies = [], []
                    for fut in as_completed(futures, timeout=timeout * (1 + retries) * max(1, len(requests) / capacity) + timeout):
                        body = fut.result()
                        if body is not None:
                            done_rows.append(futures[fut])
                            bodies.append(body)
                    out = pdf.iloc[done_rows].copy()
                    out[body_col] = pd.Series(bodies, index=out.index, dtype="object")
                    yield out
        finally:
            client.close()

    return df.mapInPandas(run, schema)
