"""Download the URLs in a DataFrame."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill import __version__
from statmill.errors import FetchError
from statmill.functions.responses import is_downloaded, is_ok
from statmill.notices import count_with_examples, log_row_count
from statmill.sources.transports import NOT_MODIFIED, HttpTransport, Transport
from statmill.storage.filesystem import Folder
from statmill.storage.scratch import materialize

# Statistical offices often reject anonymous clients. Pass a user agent with a contact address.
DEFAULT_USER_AGENT = f"statmill/{__version__}"

OnError = Literal["skip", "raise"]

# Optional request columns that describe the previously downloaded body.
_KNOWN_STATE_COLUMNS = {
    "known_etag": "string",
    "known_last_modified": "string",
    "known_sha256": "string",
    "known_since": "timestamp_ntz",
}


def fetch(
    urls: DataFrame, transport: Transport, user_agent: str = DEFAULT_USER_AGENT
) -> DataFrame:
    """Request each row's `url` and check the status. Materialize the result before reusing it.

    Adds `user_agent`, `fetched_at`, `status` and `ok`, plus `content`, `n_bytes` and `sha256` on
    success or `error` on failure. A row with a `known_etag` or `known_last_modified` is sent as a
    conditional request, for which a 304 response without a body counts as success.
    """
    responses_df = transport.get(urls.withColumn("user_agent", F.lit(user_agent)))
    status = F.col("status")
    known_state = _known(urls)
    has_content = is_downloaded(status, F.col("content"))
    is_conditional = F.coalesce(
        known_state["known_etag"], known_state["known_last_modified"]
    ).isNotNull()
    is_success = has_content | (is_conditional & status.eqNullSafe(NOT_MODIFIED))
    content = F.when(has_content, F.col("content"))
    reason = F.when(is_ok(status), "the answer has no body").otherwise(
        F.concat(F.lit("HTTP status "), status.cast("string"))
    )
    return responses_df.withColumns(
        {
            "content": content,
            "error": F.when(
                ~is_success, F.coalesce("error", reason, F.lit("no answer"))
            ),
            "ok": is_success,
            "n_bytes": F.octet_length(content).cast("bigint"),
            "sha256": F.sha2(content, 256),
        }
    )


def fetch_to_parquet(
    urls: DataFrame,
    folder: Folder,
    transport: Transport,
    user_agent: str = DEFAULT_USER_AGENT,
) -> None:
    """Write `fetch` results to a new Parquet folder, renaming `fetched_at` to `landed_at`.

    A body is omitted if it matches the row's `known_sha256` or is no newer than `known_since`;
    `has_body` flags the rows that include one. The folder is readable once its `_SUCCESS` marker
    exists. `HttpTransport` commits downloads incrementally, so the marker is created up front.
    Other transports use a single write.
    """
    known_state = _known(urls)
    if isinstance(transport, HttpTransport):
        folder.touch("_SUCCESS")
        requests_df = urls.withColumns({**known_state, "user_agent": F.lit(user_agent)})
        transport.get_into(requests_df, folder.uri())
        return
    is_newer = F.coalesce(F.col("fetched_at") > known_state["known_since"], F.lit(True))
    has_changed = F.col("sha256").isNotNull() & ~F.col("sha256").eqNullSafe(
        known_state["known_sha256"]
    )
    responses_df = (
        fetch(urls, transport, user_agent)
        .withColumn("has_body", is_newer & has_changed)
        .withColumn("content", F.when(F.col("has_body"), F.col("content")))
        .withColumnRenamed("fetched_at", "landed_at")
    )
    responses_df.write.format("parquet").mode("append").save(folder.path)
    folder.touch("_SUCCESS")


def should_raise(on_error: OnError) -> bool:
    if on_error not in get_args(OnError):
        raise ValueError(f"on_error must be 'skip' or 'raise', not {on_error!r}")
    return on_error == "raise"


def handle_failures(downloads: DataFrame, on_error: OnError = "skip") -> None:
    """Log the failures in a materialized `fetch` result, or raise if `on_error` is "raise"."""
    failures_df = downloads.filter(~F.col("ok")).select("url", "error")
    if not should_raise(on_error):
        log_row_count(failures_df, "Failed downloads")
        return
    n_failures, examples = count_with_examples(failures_df)
    if n_failures:
        raise FetchError(
            f"{n_failures} downloads failed, for example {', '.join(examples)}"
        )


def fetch_texts(
    urls: DataFrame,
    transport: Transport,
    id_column: str,
    text_column: str,
    user_agent: str = DEFAULT_USER_AGENT,
) -> DataFrame:
    """Fetch each distinct URL once as UTF-8, in the `index_pages` or `api_responses` schema."""
    responses_df = fetch(urls.select("url").distinct(), transport, user_agent)
    return materialize(
        responses_df.select(
            F.xxhash64("url", "fetched_at").alias(id_column),
            "url",
            "fetched_at",
            "status",
            F.make_valid_utf8(F.col("content").cast("string")).alias(text_column),
        )
    )


def _known(urls: DataFrame) -> dict[str, Column]:
    return {
        name: F.col(name) if name in urls.columns else F.lit(None).cast(data_type)
        for name, data_type in _KNOWN_STATE_COLUMNS.items()
    }
