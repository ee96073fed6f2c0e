"""Fetching image URLs with a user-supplied fetcher: sites in parallel, each site politely.

All URLs of one site go to one task (hash partitioning on ``site_id``), so a
site never receives two requests at once, and sites proceed in parallel on
separate tasks. Inside a task the URLs are taken in turns across its sites (the
n-th URL of every site before the (n+1)-th of any), and a site is not asked
again until ``delay`` seconds after its previous request. Failures become rows
with ``error`` set; they never stop the job.

Fetching has side effects, so the result should be written once (see
:func:`vitrine.sources.storage.materialize`) rather than recomputed; speculative
execution should stay off for the job.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Fetcher = Callable[..., tuple]

RESPONSES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("image_no", T.IntegerType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)
DEFAULT_TIMEOUT = 30.0


RESPONSE_BYTES = 16 << 20
"""Bytes of responses that a fetching task holds before it hands them on."""
ROWS_AT_ONCE = 64
"""URLs that a fetching task takes out of a batch at a time."""


def http_fetcher(timeout: float = DEFAULT_TIMEOUT) -> Fetcher:
    """A fetcher over HTTP(S): ``url -> (status, body, error)``.

    Any response counts, whatever its status; a connection that fails or times
    out gives ``(None, None, message)``.
    """

    def fetch(url: str) -> tuple:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read(), None
        except urllib.error.HTTPError as err:
            return err.code, err.read(), None
        except Exception as err:  # connection errors are data here, not failures
            return None, None, f"{type(err).__name__}: {err}"

    return fetch


def _batch(responses: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(responses, schema=to_arrow_schema(RESPONSES))


def _responses(batches: Iterator[pa.RecordBatch], fetcher: Fetcher, delay: float) -> Iterator[pa.RecordBatch]:
    """The response to each URL. Only a few rows are held as Python objects, since a ``context`` may be large."""
    ready: dict = {}
    for batch in batches:
        out, size = [], 0
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                site = row["site_id"]
                wait = ready.get(site, 0.0) - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                status, body, error = fetcher(row["url"], row["context"]) if "context" in row else fetcher(row["url"])
                ready[site] = time.monotonic() + delay
                out.append(
                    {
                        "path": row["path"],
                        "product_id": row["product_id"],
                        "image_no": row["image_no"],
                        "site_id": site,
                        "source_url": row["url"],
                        "fetched_at": dt.datetime.now(),
                        "http_status": None if status is None else int(status),
                        "error": error,
                        "content": body,
                    }
                )
                size += len(body or b"")
                if size >= RESPONSE_BYTES:
                    yield _batch(out)
                    out, size = [], 0
        yield _batch(out)


def fetch_images(
    urls: DataFrame, fetcher: Fetcher, delay: float = 1.0, partitions: int | None = None, context: str | None = None
) -> DataFrame:
    """Fetch every URL of ``urls`` (``product_id, image_no, url, site_id, path``).

    Returns one response row per URL in the image store's layout, stamped with
    the time it was received. Each site is fetched by one task, one request at a
    time; responses leave the task once they hold ``RESPONSE_BYTES``. ``context``
    names a further column whose value the fetcher gets after the URL, such as
    request headers.
    """
    # A stated count keeps Spark from merging the sites of a short list into one task.
    partitions = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_site = urls.repartition(partitions, "site_id")
    turn = F.row_number().over(Window.partitionBy("site_id").orderBy("path"))
    ordered = by_site.withColumn("__turn", turn).sortWithinPartitions("__turn", "site_id")

    more = [F.col(context).alias("context")] if context else []
    return ordered.select("product_id", "image_no", "url", "site_id", "path", *more).mapInArrow(lambda batches: _responses(batches, fetcher, delay), RESPONSES)
