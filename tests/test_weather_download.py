"""Tests for retries, rate limiting and the resumable cache. All responses are mocked; no network calls are made."""

import io
import urllib.error
import urllib.parse
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest

from tarmac.plans.weather import jobs
from tarmac.sources.weather_answers import classify_responses, resolve_request_outcomes
from tarmac.sources.weather_archive import (
    CountingClock,
    SharedBackoff,
    HttpTransport,
    RateLimiter,
    WeatherArchive,
    send_request,
)
from tarmac.sources.weather_cache import WeatherCache
from tests.awkward_data import make_response_body
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    column,
    create_input_df,
    to_rows,
)

OK_RESPONSE = (200, make_response_body(date(2022, 1, 1), hours=5))
RESPONSE_SEQUENCES = {
    "PROMPT": [OK_RESPONSE],
    "LIMITED": [(429, None), (429, None), OK_RESPONSE],
    "GARBLED": [(200, "<html>"), OK_RESPONSE],
    "BARREN": [(200, "{}")],
    "DOWN": [(None, None), (500, None), (503, None)],
}


class TaskEventLog:
    """Event log for Spark tasks, backed by a file because tasks run in separate processes."""

    def __init__(self, path: Path):
        self.path = path
        path.touch()

    def entries(self) -> list[str]:
        return self.path.read_text().split()

    def pen(self):
        path = self.path

        def append_entry(entry) -> None:
            with open(path, "a") as file:
                file.write(f"{entry}\n")

        return append_entry


@pytest.fixture
def calls(tmp_path) -> TaskEventLog:
    return TaskEventLog(tmp_path / "calls")


@pytest.fixture
def hold(tmp_path) -> SharedBackoff:
    return SharedBackoff(str(tmp_path))


@pytest.fixture
def archive(calls) -> WeatherArchive:
    record_call = calls.pen()
    response_sequences = RESPONSE_SEQUENCES

    def transport(request):
        record_call(request["airport_code"])
        return response_sequences[request["airport_code"]][request["attempt"] - 1]

    return WeatherArchive(transport, pacer=RateLimiter(lanes=2, clock=CountingClock()))


@pytest.fixture
def airports(spark):
    rows = [(code, 40.0, -75.0) for code in RESPONSE_SEQUENCES]
    return spark.createDataFrame(
        rows, "airport_code string, latitude double, longitude double"
    )


def test_requests_are_retried_until_resolved_and_not_resent(archive, airports, calls):
    responses_df = archive.fetch(airports)
    outcomes = to_rows(resolve_request_outcomes(classify_responses(responses_df)))
    assert {
        row["airport_code"]: (row["outcome"], row["attempts"], row["wait_seconds"])
        for row in outcomes
    } == {
        "PROMPT": ("ok", 1, 0),
        "LIMITED": ("ok", 3, 180),
        "GARBLED": ("ok", 2, 30),
        "BARREN": ("no_data", 1, 0),
        "DOWN": ("failed", 3, 60),
    }
    assert len(set(column(responses_df, "response_id"))) == 10
    assert sorted(calls.entries()) == sorted(
        code for code, sequence in RESPONSE_SEQUENCES.items() for _ in sequence
    )


def test_resume_requests_only_airports_without_readings(
    archive, airports, calls, folder
):
    cache = WeatherCache(folder)
    cache.resume(airports, archive.fetch)
    initial_call_count = len(calls.entries())
    cache.resume(airports, archive.fetch)
    assert set(calls.entries()[initial_call_count:]) == {"BARREN", "DOWN"}
    assert sorted(column(cache.readings(), "airport_code")) == sorted(
        ["PROMPT", "LIMITED", "GARBLED"] * 5
    )
    assert column(
        cache.last_download(), "failed_requests", order_by="airport_code"
    ) == [0, 1]
    assert column(cache.failed_requests(), "airport_code") == ["DOWN"]


def test_rate_limiter_enforces_min_interval_across_workers(hold):
    send_times = []
    for worker_id, latency_seconds in enumerate([0.01, 2.0, 7.3]):
        limiter = RateLimiter(lanes=3, clock=CountingClock(1000.2))
        for _ in range(10):
            limiter.wait_for_turn(worker_id, hold)
            send_times.append(limiter.clock.now())
            limiter.clock.sleep(latency_seconds)
    assert min(
        later - earlier for earlier, later in pairwise(sorted(send_times))
    ) == pytest.approx(1.5)


@pytest.mark.parametrize(
    "status, attempt, own_wait, others_wait",
    [(429, 1, 60, 60), (429, 2, 120, 120), (429, 3, 180, 180), (500, 1, 30, 0)],
)
def test_backoff_is_shared_for_rate_limits_and_per_request_for_errors(
    hold, status, attempt, own_wait, others_wait
):
    def simulate_request(
        worker_id: int, now: float, status: int, retry_at: float = 0
    ) -> dict:
        limiter = RateLimiter(lanes=3, clock=CountingClock(now))
        return send_request(
            {"attempt": attempt, "retry_at": retry_at},
            lambda _: (status, None),
            limiter,
            hold,
            worker_id,
        )

    failed_response = simulate_request(0, 1000, status)
    failed_at = failed_response["answered_at"]
    for worker_id, wait, retry_at in [
        (1, others_wait, 0),
        (2, others_wait, 0),
        (0, own_wait, failed_response["retry_at"]),
    ]:
        assert (
            wait
            <= simulate_request(worker_id, failed_at, 200, retry_at)["answered_at"]
            - failed_at
            <= wait + 3 * 1.5
        )


def test_airport_without_recorded_responses_is_requested_and_fails(spark, airports):
    archive = WeatherArchive.replaying(create_input_df(spark, "weather_responses", []))
    outcomes_df = resolve_request_outcomes(classify_responses(archive.fetch(airports)))
    actual = outcomes_df.select(
        "start_date", "end_date", "outcome", "attempts"
    ).collect()
    assert actual == [(date(2019, 1, 1), date(2023, 8, 31), "failed", 3)] * len(
        RESPONSE_SEQUENCES
    )


def test_response_body_must_be_exactly_one_json_object(spark):
    suffixes = [
        '],"x":[',
        "]}",
        '],"documents":[{}',
        '],"seal":0}',
        '],"complete":true}',
        ",{}",
        " x",
    ]
    bodies = [
        f" {OK_RESPONSE[1]}\n",
        "{}",
        *(prefix + suffix for prefix in (OK_RESPONSE[1], "{}") for suffix in suffixes),
    ]
    rows = [
        {"response_id": response_id, "http_status": 200, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    verdicts = column(
        classify_responses(create_input_df(spark, "weather_responses", rows)),
        "verdict",
        "response_id",
    )
    assert verdicts == ["ok", "no_data", *["error"] * 14]


def test_http_transport_builds_request_and_converts_errors_to_responses(monkeypatch):
    response = io.BytesIO(b"{}")
    response.status = 200
    outcomes = [
        response,
        urllib.error.HTTPError("", 429, "", None, None),
        TimeoutError(),
    ]
    sent_requests = []

    def fake_urlopen(url, timeout):
        sent_requests.append(
            (urllib.parse.parse_qs(urllib.parse.urlsplit(url).query), timeout)
        )
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    transport = HttpTransport("https://archive.invalid/hourly")
    request = {
        "latitude": 40.5,
        "longitude": -75.0,
        "start_date": date(2019, 1, 1),
        "end_date": date(2019, 1, 7),
    }
    assert [transport(request) for _ in range(3)] == [
        (200, "{}"),
        (429, None),
        (None, None),
    ]
    query, timeout = sent_requests[0]
    assert (timeout, query["latitude"], query["end_date"]) == (
        30,
        ["40.5"],
        ["2019-01-07"],
    )
    assert query["hourly"] == [
        "temperature_2m,precipitation,windspeed_10m,cloudcover,weathercode"
    ]


def test_incomplete_batch_is_ignored_and_downloaded_again(spark, awkward_dir, folder):
    expected = run_reference_sql(awkward_dir, "weather_cache_resume")
    jobs.weather_cache_resume(spark, awkward_dir, folder.path)
    (Path(folder.path) / "weather_cache/readings/batch_1/_SUCCESS").unlink()
    assert_same_rows(
        WeatherCache(folder / "weather_cache").readings(),
        run_reference_sql(awkward_dir, "weather_readings"),
    )
    for _ in range(2):
        assert_same_rows(
            jobs.weather_cache_resume(spark, awkward_dir, folder.path), expected
        )


def test_fetch_stores_each_accepted_response_once_and_records_failures(
    spark, awkward_dir, folder
):
    requests_df = jobs.weather_fetch(spark, awkward_dir, folder.path)
    accepted_df = requests_df.filter("outcome = 'ok'").select("response_id")
    assert_same_rows(
        (folder / "accepted_answers").read().select("response_id"), accepted_df
    )
    assert_same_rows(
        (folder / "failed_requests").read(), requests_df.filter("outcome = 'failed'")
    )
