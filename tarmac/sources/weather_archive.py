"""Download hourly weather from a remote archive using parallel, rate-limited tasks.

Each attempt is one Spark stage that sends every pending request once and materializes the responses. Spark
then classifies them and passes the failed requests to the next attempt. As a result, losing an executor only
resends the requests of its running task, and downstream queries never resend any.
"""

import http.client
import logging
import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.relational import union_all
from tarmac.schemas import WEATHER_RESPONSES
from tarmac.sources.weather_answers import (
    ERROR_WAIT,
    TERMINAL_VERDICTS,
    HOURLY_VARIABLES,
    HTTP_TOO_MANY_REQUESTS,
    MAX_ATTEMPTS,
    RATE_LIMIT_WAIT,
    REQUEST_KEY,
    classify_responses,
)
from tarmac.storage import materialize, working_folder

log = logging.getLogger(__name__)

# Serialize the HTTP client with each task, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request's columns, including ``attempt``, and returns the HTTP status and body (both None on timeout).
Transport = Callable[[dict], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """A transport that fetches hourly weather for a request's coordinates from the archive at ``url``."""

    url: str
    time_zone: str = "America/New_York"
    timeout_seconds: float = 30

    def __call__(self, request: dict) -> tuple[int | None, str | None]:
        params = {
            name: request[name]
            for name in ("latitude", "longitude", "start_date", "end_date")
        }
        params |= {
            "hourly": ",".join(HOURLY_VARIABLES),
            "timezone": self.time_zone,
            "wind_speed_unit": "mph",
        }
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(
                request_url, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


def replay(request: dict) -> tuple[int | None, str | None]:
    """Return the request's ``recorded`` response for this attempt, or simulate a timeout if there is none."""
    response = next(
        (
            entry
            for entry in request["recorded"] or []
            if entry["attempt"] == request["attempt"]
        ),
        {},
    )
    return response.get("http_status"), response.get("body")


class WallClock:
    now = staticmethod(time.time)
    sleep = staticmethod(time.sleep)


@dataclass
class CountingClock:
    """A simulated clock whose ``sleep`` advances the time without blocking."""

    seconds: float = 0.0

    def now(self) -> float:
        return self.seconds

    def sleep(self, seconds: float) -> None:
        self.seconds += seconds


@dataclass(frozen=True)
class SharedBackoff:
    """A backoff deadline before which no task may send requests.

    Each rate-limited response adds a marker file to a shared folder, named after the time its backoff expires.
    """

    folder: str

    def extend(self, deadline: float) -> None:
        file_system, path = self._resolve()
        file_system.open_output_stream(f"{path}/{deadline!r}").close()

    def until(self) -> float:
        file_system, path = self._resolve()
        return max(
            (
                float(marker.base_name)
                for marker in file_system.get_file_info(fs.FileSelector(path))
            ),
            default=0,
        )

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            urllib.parse.quote(self.folder.replace("s3a://", "s3://"), safe="/:@")
        )


@dataclass(frozen=True)
class RateLimiter:
    """A cluster-wide rate limiter that spaces requests ``pause_seconds`` apart.

    Wall-clock time is divided into slots assigned round-robin to ``lanes`` parallel tasks, one per partition.
    A task sends a request only at the start of one of its own slots.
    """

    lanes: int = 4
    pause_seconds: float = 1.5
    clock: WallClock | CountingClock = WallClock()

    def wait_for_turn(
        self, partition_id: int, backoff: SharedBackoff, not_before: float = 0
    ) -> None:
        """Sleep until the partition's next time slot after both ``not_before`` and the shared backoff deadline."""
        while True:
            now = self.clock.now()
            self.clock.sleep(self._next_turn(partition_id, max(now, not_before)) - now)
            not_before = backoff.until()
            if not_before <= self.clock.now():
                return

    def _next_turn(self, partition_id: int, after: float) -> float:
        if not self.pause_seconds:
            return after
        next_slot = math.floor(after / self.pause_seconds) + 1
        return (
            next_slot + (partition_id - next_slot) % self.lanes
        ) * self.pause_seconds


@dataclass(frozen=True)
class WeatherArchive:
    """A client that downloads a date range from the remote archive, or replays ``recorded`` responses instead."""

    transport: Transport
    start_date: date = date(2019, 1, 1)
    end_date: date = date(2023, 8, 31)
    pacer: RateLimiter = RateLimiter()
    recorded: DataFrame | None = None

    @classmethod
    def replaying(cls, responses_df: DataFrame) -> "WeatherArchive":
        """Create a client that replays ``weather_responses`` rows, using a simulated clock instead of sleeping."""
        return cls(
            replay, pacer=RateLimiter(clock=CountingClock()), recorded=responses_df
        )

    def fetch(self, airports_df: DataFrame) -> DataFrame:
        """Download the full date range for each airport, or only its recorded date ranges if it has any."""
        date_range = {
            "start_date": F.lit(self.start_date),
            "end_date": F.lit(self.end_date),
        }
        if self.recorded is None:
            return self.download(airports_df.withColumns(date_range))
        recorded_df = (
            self.recorded.join(airports_df, "airport_code", "left_semi")
            .withColumn(
                "attempt",
                F.row_number().over(
                    Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
                ),
            )
            .filter(F.col("attempt") <= MAX_ATTEMPTS)
            .groupBy(*REQUEST_KEY)
            .agg(
                F.collect_list(F.struct("attempt", "http_status", "body")).alias(
                    "recorded"
                )
            )
        )
        requests_df = airports_df.join(recorded_df, "airport_code", "left")
        return self.download(
            requests_df.withColumns(
                {
                    name: F.coalesce(name, default)
                    for name, default in date_range.items()
                }
            )
        )

    def download(self, requests_df: DataFrame) -> DataFrame:
        """Send the requests and return every response, including retries, in the ``weather_responses`` schema."""
        pending_df = requests_df.withColumns(
            {"request_no": F.monotonically_increasing_id(), "retry_at": F.lit(0.0)}
        )
        response_dfs = []
        start_time = self.pacer.clock.now()
        with working_folder(requests_df.sparkSession) as work_dir:
            backoff, now = (
                SharedBackoff((work_dir / "holds").create().absolute()),
                start_time,
            )
            for attempt in range(1, MAX_ATTEMPTS + 1):
                pending_df = (work_dir / f"attempt_{attempt}").store(pending_df)
                if response_dfs and pending_df.isEmpty():
                    break
                scheduled_df = pending_df.withColumn(
                    "retry_at", F.greatest("retry_at", F.lit(now))
                )
                response_dfs.append(
                    materialize(
                        _run_attempt(
                            scheduled_df, attempt, self.transport, self.pacer, backoff
                        )
                    )
                )
                now = response_dfs[-1].agg(F.max("answered_at")).first()[0] or now
                failed_df = classify_responses(response_dfs[-1]).filter(
                    ~F.col("verdict").isin(*TERMINAL_VERDICTS)
                )
                pending_df = pending_df.drop("retry_at").join(
                    failed_df.select("request_no", "retry_at"), "request_no"
                )
        log.info(
            "the download took %.0f seconds, pauses and waits included",
            now - start_time,
        )
        return union_all(*response_dfs).select(*WEATHER_RESPONSES)


def send_request(
    request: dict,
    transport: Transport,
    limiter: RateLimiter,
    backoff: SharedBackoff,
    partition_id: int,
) -> dict:
    """Send the request once, in the partition's next time slot.

    A rate-limited response makes every task back off, whereas ``retry_at`` delays only this request.
    """
    limiter.wait_for_turn(partition_id, backoff, request["retry_at"])
    status, body = transport(request)
    now = limiter.clock.now()
    if status == HTTP_TOO_MANY_REQUESTS:
        backoff.extend(now + RATE_LIMIT_WAIT * request["attempt"])
    return {
        "http_status": status,
        "body": body,
        "answered_at": now,
        "retry_at": now + ERROR_WAIT,
    }


def _run_attempt(
    requests_df: DataFrame,
    attempt: int,
    transport: Transport,
    limiter: RateLimiter,
    backoff: SharedBackoff,
) -> DataFrame:
    key_cols = ["request_no", *REQUEST_KEY]
    response_types = {
        "http_status": pa.int32(),
        "body": pa.string(),
        "answered_at": pa.float64(),
        "retry_at": pa.float64(),
    }

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, request in enumerate(batch.to_pylist()):
                response = send_request(
                    {**request, "attempt": attempt},
                    transport,
                    limiter,
                    backoff,
                    TaskContext.get().partitionId(),
                )
                key_arrays = {
                    name: batch[name].slice(row_index, 1) for name in key_cols
                }
                yield pa.record_batch(
                    key_arrays
                    | {
                        name: pa.array([response[name]], dtype)
                        for name, dtype in response_types.items()
                    }
                )

    schema = (
        requests_df.select(*key_cols)
        .schema.add("http_status", "integer")
        .add("body", "string")
    )
    schema = schema.add("answered_at", "double").add("retry_at", "double")
    partitioned_df = requests_df.repartition(limiter.lanes).sortWithinPartitions(
        "retry_at"
    )
    return partitioned_df.mapInArrow(fetch_responses, schema).withColumn(
        "response_id", F.col("request_no") * MAX_ATTEMPTS + attempt
    )
