"""Classify weather archive responses, resolve retry outcomes, and flatten responses into hourly readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import or_zero
from tarmac.operators.relational import with_pushdown_barrier

# Maps each hourly variable in the archive API to its output column.
HOURLY_VARIABLES = {
    "temperature_2m": "temperature",
    "precipitation": "precipitation",
    "windspeed_10m": "windspeed",
    "cloudcover": "cloudcover",
    "weathercode": "weathercode",
}

REQUEST_KEY = ("airport_code", "start_date", "end_date")

# Retry policy: attempts per request, and backoff in seconds after a rate limit (times the attempt number) or an error.
MAX_ATTEMPTS = 3
RATE_LIMIT_WAIT = 60
ERROR_WAIT = 30

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Requests with these verdicts are not retried.
TERMINAL_VERDICTS = ("ok", "no_data")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]\z"
)
_HOURLY_SCHEMA = (
    "struct<time: array<string>, "
    + ", ".join(f"{name}: array<double>" for name in HOURLY_VARIABLES)
    + ">"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` ('ok', 'no_data', 'rate_limited' or 'error') and, for 'ok' responses, the ``hourly`` data.

    A response is 'ok' only if all six arrays are present, of equal length and correctly typed.
    """
    parsed_df = with_pushdown_barrier(
        responses_df, "_parsed", _parse_body(_HOURLY_SCHEMA)
    )
    hourly = _extract_payload("_parsed")["hourly"]
    length_checks = [
        F.array_size(hourly[name]) == F.array_size(hourly["time"])
        for name in HOURLY_VARIABLES
    ]
    timestamp_check = F.forall(
        hourly["time"],
        lambda ts: ts.rlike(_TIMESTAMP_PATTERN) & _parse_date(ts).isNotNull(),
    )
    is_valid = F.forall(
        F.array(*length_checks, timestamp_check), lambda passed: passed
    ).eqNullSafe(True)
    parsed_df = with_pushdown_barrier(parsed_df, "_usable", is_valid)

    # The struct schema can't tell an empty "hourly" from one with only unknown keys, so reparse invalid ones as a map.
    parsed_df = with_pushdown_barrier(
        parsed_df,
        "_members",
        F.when(~F.col("_usable"), _parse_body("map<string, string>")),
    )
    payload = _extract_payload("_members")
    verdict = (
        F.when(F.col("_usable"), "ok")
        .when(
            payload.isNotNull()
            & (or_zero(F.array_size(F.map_keys(payload["hourly"]))) == 0),
            "no_data",
        )
        .when(F.col("http_status") == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .otherwise("error")
    )
    return parsed_df.select(
        *responses_df.columns,
        verdict.alias("verdict"),
        F.when(F.col("_usable"), hourly).alias("hourly"),
    )


def _parse_body(hourly_type: str) -> Column:
    """Parse the body inside a JSON envelope, so trailing text that ``from_json`` would ignore is a syntax error.

    To prevent a body from injecting envelope fields, the envelope must have exactly two keys and end with
    a ``seal`` checksum equal to the body's hash.
    """
    envelope = F.concat(
        F.lit('{"documents":['),
        "body",
        F.lit('],"seal":'),
        F.xxhash64("body"),
        F.lit("}"),
    )
    schema = (
        f"documents array<struct<hourly: {hourly_type}>>, seal bigint, corrupt string"
    )
    should_parse = (F.col("http_status") == HTTP_OK) & (
        F.array_size(F.json_object_keys(envelope)) == 2
    )
    return F.when(should_parse, F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))


def _extract_payload(envelope_col: str) -> Column:
    """Return the parsed body, or null unless it was exactly one well-formed JSON object matching the schema."""
    envelope = F.col(envelope_col)
    checksum_matches = envelope["seal"] == F.xxhash64("body")
    is_valid = (
        envelope["corrupt"].isNull()
        & checksum_matches
        & (F.array_size(envelope["documents"]) == 1)
    )
    return F.when(is_valid, F.get(envelope["documents"], 0))


def _parse_date(timestamp: Column) -> Column:
    return F.substring(timestamp, 1, 10).try_cast("date")


def flatten_responses(classified_df: DataFrame) -> DataFrame:
    """Explode each 'ok' response into one reading per array index, without time zone conversion."""
    arrays = [F.col("hourly")[name].alias(name) for name in ("time", *HOURLY_VARIABLES)]
    exploded_df = classified_df.filter(F.col("verdict") == "ok").select(
        "response_id",
        "airport_code",
        F.posexplode(F.arrays_zip(*arrays)).alias("hour_index", "reading"),
    )
    timestamp = F.col("reading.time")
    return exploded_df.select(
        "response_id",
        "hour_index",
        "airport_code",
        _parse_date(timestamp).alias("fl_date"),
        F.substring(timestamp, 12, 2).try_cast("int").alias("dep_hour"),
        *[
            F.col("reading")[name].alias(column)
            for name, column in HOURLY_VARIABLES.items()
        ],
    )


def resolve_request_outcomes(classified_df: DataFrame) -> DataFrame:
    """Return each request's outcome by applying the retry policy to its responses in ``response_id`` order.

    Response bodies are dropped before the shuffle, and each task emits at most ``MAX_ATTEMPTS`` responses per
    request. An attempt with no response counts as an error.
    """
    attempt = F.row_number().over(
        Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
    )
    attempts_df = (
        classified_df.select(
            *REQUEST_KEY,
            "response_id",
            "verdict",
            F.array_size("hourly.time").alias("hour_count"),
        )
        .withColumn("attempt", attempt)
        .filter(F.col("attempt") <= MAX_ATTEMPTS)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("attempt", "verdict", "response_id", "hour_count")
                )
            ).alias("log")
        )
        .withColumn(
            "final",
            F.get(
                F.filter(
                    "log", lambda response: response["verdict"].isin(*TERMINAL_VERDICTS)
                ),
                0,
            ),
        )
    )

    def get_backoff_seconds(attempt: int) -> Column:
        return (
            F.when(F.col("final.attempt") <= attempt, 0)
            .when(
                F.get("log", attempt - 1)["verdict"] == "rate_limited",
                RATE_LIMIT_WAIT * attempt,
            )
            .otherwise(ERROR_WAIT if attempt < MAX_ATTEMPTS else 0)
        )

    return attempts_df.select(
        *REQUEST_KEY,
        F.coalesce("final.verdict", F.lit("failed")).alias("outcome"),
        F.coalesce("final.attempt", F.lit(MAX_ATTEMPTS)).alias("attempts"),
        sum(
            get_backoff_seconds(attempt) for attempt in range(1, MAX_ATTEMPTS + 1)
        ).alias("wait_seconds"),
        F.when(F.col("final.verdict") == "ok", F.col("final.response_id")).alias(
            "response_id"
        ),
        or_zero("final.hour_count").alias("hour_count"),
    )


def accepted_answers(responses_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return the accepted response for each request whose outcome is 'ok'."""
    return responses_df.join(
        outcomes_df.filter(F.col("outcome") == "ok").select("response_id"),
        "response_id",
        "left_semi",
    )
