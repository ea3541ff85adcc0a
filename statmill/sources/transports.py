"""Transports that fetch each URL in a DataFrame, over the network or from recorded responses."""

import hashlib
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from itertools import chain, islice
from threading import Lock
from typing import Any, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmill.functions.urls import url_host
from statmill.operators.joins import bloom_prefilter
from statmill.operators.ranking import latest_per_key_wide_rows
from statmill.storage.filesystem import written_whole

# Maps each cache validator column to its response header and its conditional request header.
CACHE_VALIDATORS = {
    "etag": ("etag", "If-None-Match"),
    "last_modified": ("last-modified", "If-Modified-Since"),
}
NOT_MODIFIED = 304

_RESPONSE_SCHEMA = (
    "fetched_at timestamp_ntz, status int, content binary, error string, "
    "etag string, last_modified string"
)
_RESPONSE_ARROW_TYPES = {
    "fetched_at": pa.timestamp("us"),
    "status": pa.int32(),
    "content": pa.binary(),
    "error": pa.string(),
    "etag": pa.string(),
    "last_modified": pa.string(),
}
# HTTP status codes that indicate the request should be retried later.
_TRANSIENT_STATUSES = frozenset({429, 500, 502, 503, 504})
# RFC 3986 reserved characters, plus '%' to avoid double-encoding existing escapes.
_URL_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"


class Transport(Protocol):
    def get(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's `url` using its `user_agent`.

        Keeps the input columns and adds `fetched_at`, `status`, `content` and `error`. `error` is
        set only when no response was received; it is null for an HTTP error status.

        A transport may also return a response's `etag` and `last_modified`. Later requests pass
        them back as `known_etag` and `known_last_modified`, and may get a 304 without content.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays a `file_responses` log, returning the latest recorded response for each URL."""

    responses: DataFrame

    def get(self, requests: DataFrame) -> DataFrame:
        candidates_df = bloom_prefilter(self.responses, requests.select("url"))
        latest_df = latest_per_key_wide_rows(
            candidates_df, ["url"], ["fetched_at", "response_id"]
        )
        error = F.when(F.col("response_id").isNull(), "no answer was recorded").when(
            F.col("status").isNull(), "timed out"
        )
        return requests.join(latest_df, "url", "left").select(
            *requests.columns, "fetched_at", "status", "content", error.alias("error")
        )


@dataclass(frozen=True)
class HttpTransport:
    """Downloads on the executors, with at most `partitions * threads` concurrent requests.

    Each host is rate-limited to `requests_per_second` across the cluster, including retries; None
    disables the limit. A host's URLs are hashed into `lanes_per_host` buckets (lanes). Each lane
    enforces its share of the rate, so tasks need no coordination. A task processes its lanes
    round-robin.

    Requests that time out or return a transient status are tried up to `attempts` times, with
    exponential backoff. A Retry-After header pauses the whole lane for at most `timeout_seconds`.
    `get_into` commits every `unit_urls` downloads, so an interrupted task loses at most that many.
    """

    partitions: int = 16
    threads: int = 4
    timeout_seconds: float = 60.0
    attempts: int = 3
    pause_seconds: float = 1.0
    unit_urls: int = 32
    headers: Mapping[str, str] = field(default_factory=dict)
    open_url: Callable[..., Any] = urlopen
    requests_per_second: float | None = 10.0
    lanes_per_host: int = 4

    def __post_init__(self) -> None:
        rate = self.requests_per_second
        if (rate is not None and not rate > 0) or min(
            self.lanes_per_host, self.unit_urls
        ) < 1:
            raise ValueError(
                "The rate, the lanes per host and the URLs per unit must be positive"
            )

    def get(self, requests: DataFrame) -> DataFrame:
        schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
        return self._dealt(requests).mapInArrow(
            lambda batches: self._download(batches, _Pace()), schema
        )

    def get_into(self, requests: DataFrame, output_uri: str) -> None:
        """Download to Parquet files under `output_uri`, which Arrow must be able to write to.

        The rows match those of `fetch_to_parquet`. Each chunk is written atomically to a file named
        after a hash of its requests, so a retried task skips completed chunks and writes no
        duplicates.
        """

        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (filesystem, path), rate_limiter = (
                fs.FileSystem.from_uri(output_uri),
                _Pace(),
            )
            rows = (
                batch.slice(index, 1)
                for batch in batches
                for index in range(batch.num_rows)
            )
            while chunk := list(islice(rows, self.unit_urls)):
                chunk_key = repr([row.to_pylist() for row in chunk]).encode()
                file_path = (
                    f"{path}/unit-{hashlib.sha256(chunk_key).hexdigest()[:32]}.parquet"
                )
                if not filesystem.get_file_info(file_path).is_file:
                    with written_whole(filesystem, file_path) as stream:
                        _write_parquet(
                            map(_to_landed_batch, self._download(chunk, rate_limiter)),
                            stream,
                        )
            yield from ()

        download_df = self._dealt(requests).mapInArrow(download_partition, "url string")
        download_df.write.format("noop").mode("overwrite").save()

    def _dealt(self, requests: DataFrame) -> DataFrame:
        """Partition requests by lane and order each partition round-robin across its lanes.

        Adds `_lane` and `_seconds`, the minimum interval between requests in that lane.
        """
        host = url_host(F.col("url"))
        url_hash = F.xxhash64("url")
        is_rate_limited = F.lit(self.requests_per_second is not None) & (host != "")
        host_lane = F.xxhash64(host, F.pmod(url_hash, F.lit(self.lanes_per_host)))
        interval_seconds = self.lanes_per_host / (self.requests_per_second or 1)
        partitioned_df = requests.withColumns(
            {
                "_lane": F.when(is_rate_limited, host_lane).otherwise(url_hash),
                "_seconds": F.when(is_rate_limited, interval_seconds).otherwise(0.0),
            }
        ).repartition(self.partitions, "_lane")
        sort_columns = ["url", *requests.drop("url").columns]
        lane_position = F.row_number().over(
            Window.partitionBy("_lane").orderBy(*sort_columns)
        )
        return (
            partitioned_df.withColumn("_turn", lane_position)
            .sortWithinPartitions("_turn", *sort_columns)
            .drop("_turn")
        )

    def _download(
        self, batches: Iterable[pa.RecordBatch], rate_limiter: "_Pace"
    ) -> Iterator[pa.RecordBatch]:
        # Yield responses one at a time so that a task only holds in-flight bodies in memory.
        with ThreadPoolExecutor(self.threads) as pool:
            in_flight = deque()
            for batch in batches:
                for index in range(batch.num_rows):
                    in_flight.append(
                        pool.submit(
                            self._answer_row, batch.slice(index, 1), rate_limiter
                        )
                    )
                    if len(in_flight) >= 2 * self.threads:
                        yield in_flight.popleft().result()
            for future in in_flight:
                yield future.result()

    def _answer_row(self, row: pa.RecordBatch, rate_limiter: "_Pace") -> pa.RecordBatch:
        (request,) = row.to_pylist()
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            rate_limiter.take_turn(request["_lane"], request["_seconds"])
            response = self._request(request)
            if (
                "error" not in response
                and response["status"] not in _TRANSIENT_STATUSES
            ):
                break
            rate_limiter.hold(
                request["_lane"],
                min(response.get("retry_after", 0), self.timeout_seconds),
            )
        response["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
        row = row.drop_columns(["_lane", "_seconds"])
        for name, data_type in _RESPONSE_ARROW_TYPES.items():
            row = row.append_column(name, pa.array([response.get(name)], data_type))
        return row

    def _request(self, row: Mapping[str, Any]) -> dict[str, Any]:
        validators = {
            name: row[f"known_{name}"]
            for name in CACHE_VALIDATORS
            if row.get(f"known_{name}")
        }
        conditional_headers = {
            CACHE_VALIDATORS[name][1]: value for name, value in validators.items()
        }
        try:
            headers = {
                **self.headers,
                **conditional_headers,
                "User-Agent": row["user_agent"],
            }
            request = Request(
                quote(row["url"] or "", safe=_URL_PUNCTUATION), headers=headers
            )
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                # Schemes such as file: have no status code, so assume 200 if nothing was raised.
                status, content = response.status or 200, response.read()
                metadata = _parse_response_headers(getattr(response, "headers", None))
        except HTTPError as http_error:
            status, content, metadata = (
                http_error.code,
                None,
                _parse_response_headers(http_error.headers),
            )
            http_error.close()
        except (OSError, HTTPException, ValueError) as error:
            return {"error": f"{type(error).__name__}: {error}"}
        if status == NOT_MODIFIED:
            return {"status": status, **validators, **metadata}
        return {
            "status": status,
            "content": content if status < 400 else None,
            **metadata,
        }


class _Pace:
    """Per-task rate limiter that tracks when each lane may send its next request."""

    def __init__(self) -> None:
        self._free_at: dict[int, float] = {}
        self._lock = Lock()

    def take_turn(self, lane: int, interval_seconds: float) -> None:
        """Block until the lane is available, then reserve it for `interval_seconds`."""
        while True:
            with self._lock:
                now = time.monotonic()
                wait_seconds = self._free_at.get(lane, now) - now
                if wait_seconds <= 0:
                    busy_lanes = {
                        lane_id: free_at
                        for lane_id, free_at in self._free_at.items()
                        if free_at > now
                    }
                    self._free_at = busy_lanes | {lane: now + interval_seconds}
                    return
            time.sleep(wait_seconds)

    def hold(self, lane: int, delay_seconds: float) -> None:
        with self._lock:
            self._free_at[lane] = max(
                self._free_at.get(lane, 0), time.monotonic() + delay_seconds
            )


def _parse_response_headers(headers: Mapping[str, str] | None) -> dict[str, Any]:
    """Extract the cache validators and Retry-After delay, converting an HTTP date to seconds."""
    normalized_headers = {
        name.lower(): value for name, value in (headers or {}).items()
    }
    validators = {
        name: normalized_headers[header]
        for name, (header, _) in CACHE_VALIDATORS.items()
        if normalized_headers.get(header)
    }
    retry_after = normalized_headers.get("retry-after", "").strip()
    if retry_after.isdecimal():
        return validators | {"retry_after": int(retry_after)}
    try:
        return validators | {
            "retry_after": parsedate_to_datetime(retry_after).timestamp() - time.time()
        }
    except ValueError:
        return validators


def _to_landed_batch(answer: pa.RecordBatch) -> pa.RecordBatch:
    (row,) = answer.to_pylist()
    content = row["content"]
    status = row["status"]
    known_since = row["known_since"]
    is_not_modified = status == NOT_MODIFIED and any(
        row[f"known_{name}"] for name in CACHE_VALIDATORS
    )
    has_failed = content is None and not is_not_modified
    sha256 = None if content is None else hashlib.sha256(content).hexdigest()
    is_new = sha256 not in (None, row["known_sha256"]) and (
        not known_since or row["fetched_at"] > known_since
    )
    error = row["error"] or f"HTTP status {status}"
    result_columns = {
        "landed_at": answer["fetched_at"],
        "n_bytes": pa.array([None if content is None else len(content)], pa.int64()),
        "sha256": pa.array([sha256], pa.string()),
        "error": pa.array([error if has_failed else None], pa.string()),
        "has_body": [is_new],
        "content": answer["content"] if is_new else pa.nulls(1, pa.binary()),
    }
    base_batch = answer.drop_columns(["fetched_at"])
    return pa.record_batch(
        dict(zip(base_batch.schema.names, base_batch.columns)) | result_columns
    )


def _write_parquet(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
    first_batch = next(batches)
    with pq.ParquetWriter(stream, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
