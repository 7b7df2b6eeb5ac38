"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the malformed CSV and JSON. To simulate skew, a third of the
flights, readings and scores share one key. Columns that allow edge-case values sometimes get them.
"""

import json
import random
from datetime import date, datetime, timedelta

from tarmac.ml.inputs import INPUTS
from tarmac.schemas import DELAY_CAUSES, FLIGHT_RECORD, WEATHER_MEASURES
from tarmac.sources.weather_answers import HOURLY_VARIABLES

NAN, INF = float("nan"), float("inf")

# The last two sort differently by code point than by UTF-16 code unit.
AIRPORTS = [
    "HUBA",
    "HUBB",
    "PEND",
    "WAIT",
    "huba",
    " HUBA",
    "A-B",
    "",
    "OVERLONGCODE",
    "\uff21X",
    "\U0001d400X",
]
AIRLINES = {
    "A1": "Plain Air Inc.",
    "a1": '\u00a0Comma, "Quote" Air. ',
    "B2": "\tM\u00fcller Flug..",
    "C3": "None",
    "": ".",
    "D4": "Two\nLines\\",
}
# Year boundaries, leap days, and US daylight saving time transitions.
DAYS = [
    *(
        "2019-03-10",
        "2019-07-02",
        "2019-11-03",
        "2019-12-31",
        "2020-02-29",
        "2021-12-31",
        "2022-01-01",
    ),
    *(
        "2022-01-02",
        "2022-02-01",
        "2022-12-30",
        "2022-12-31",
        "2023-01-01",
        "2023-02-01",
        "2024-02-29",
    ),
]
HOURS = [0, 1, 2, 8, 9, 22, 23]
HOT_FLIGHT = {
    "fl_date": "2022-01-01",
    "airline_code": "A1",
    "origin": "HUBA",
    "dest": "HUBB",
    "crs_dep_time": "830",
}
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2022-02-30",
        "2022-1-1",
        " 2022-01-01",
        "2022-01-01\n",
        "2022-01-01T08",
    ),
    *("0000-01-01", "0019-05-01", "1582-10-10"),
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p4",
    " 7 ",
    "+15",
    "4.5e1",
    ".5",
    "15.",
    "-0.0",
]
EDGE_CASE_TIMES = [
    None,
    "8:05",
    "0835",
    "2400",
    "2399",
    "2500",
    "-5",
    "835.5",
    "1e12",
    "1.4e3",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    row_ids = rng.sample(range(-500, 5000), 1499) + [2**62]
    return {
        "raw_flights": [{"row_id": row_id, **_make_flight(rng)} for row_id in row_ids],
        "flight_files": _make_flight_files(rng),
        "raw_airports": _make_airports(rng),
        "weather_cache": [_make_reading(rng) for _ in range(900)],
        "weather_responses": _make_responses(rng),
        "score_log": _make_scores(rng),
        "model_trees": model_trees(rng),
        "holiday_dates": [
            {
                "holiday_date": date.fromisoformat(day),
                "holiday_name": f"Holiday of {day}",
            }
            for day in (
                "2018-12-31",
                "2019-07-04",
                "2020-01-01",
                "2021-12-31",
                "2022-06-01",
                "2023-01-01",
            )
        ],
        "later_flights": [
            {"row_id": row_id, **_make_flight(rng)} for row_id in row_ids[:200]
        ],
        "later_weather": [_make_reading(rng) for _ in range(200)],
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_flight(rng: random.Random) -> dict:
    code = rng.choice(list(AIRLINES))
    record = {
        **{
            name: _maybe_edge_case(rng, float(rng.randint(0, 40)), [None, NAN])
            for name in FLIGHT_RECORD
        },
        **{
            cause: _maybe_edge_case(rng, None, [0.0, 5.0, 22.5, NAN], 0.6)
            for cause in DELAY_CAUSES
        },
        "fl_date": _maybe_edge_case(rng, rng.choice(DAYS), EDGE_CASE_DATES),
        "airline": _maybe_edge_case(rng, AIRLINES[code], [None, "x" * 101]),
        "airline_dot": _maybe_edge_case(rng, f"Air: {code}", [None]),
        "airline_code": _maybe_edge_case(rng, code, [None], 0.02),
        "dot_code": _maybe_edge_case(rng, 19_000, [None, -1]),
        "fl_number": _maybe_edge_case(rng, 1, [None, 2]),
        "origin": _maybe_edge_case(
            rng, rng.choice(AIRPORTS[:4]), [*AIRPORTS, None], 0.3
        ),
        "origin_city": _maybe_edge_case(
            rng, "Town, ST", [None, "\U0001d400" * 100, "y" * 101], 0.04
        ),
        "dest": _maybe_edge_case(
            rng, rng.choice(AIRPORTS[:4]), [*AIRPORTS, None, "SINK"], 0.3
        ),
        "dest_city": "City, ST",
        "crs_dep_time": _maybe_edge_case(
            rng, str(rng.choice(HOURS) * 100 + rng.choice([0, 1, 30])), EDGE_CASE_TIMES
        ),
        "dep_delay": _maybe_edge_case(
            rng,
            f"{rng.choice([-9, 0, 14, 15, 44, 45, 119, 120, 1500])}.0",
            EDGE_CASE_NUMBERS,
        ),
        "arr_delay": _maybe_edge_case(
            rng, f"{rng.choice([-3, 15, 45])}.0", EDGE_CASE_NUMBERS
        ),
        "cancelled": _maybe_edge_case(rng, 0.0, [1.0, 1.0, None, NAN, -0.0]),
        "cancellation_code": rng.choice([None, "A", "B", "C", "D", "a"]),
        "diverted": _maybe_edge_case(rng, 0.0, [1.0, None], 0.03),
        "crs_elapsed_time": _maybe_edge_case(
            rng, float(rng.randint(30, 300)), [None, NAN, 0.0, -60.0]
        ),
        "distance": _maybe_edge_case(
            rng, float(rng.randint(50, 3000)), [None, NAN, 0.0, -5.0]
        ),
    }
    if record["origin"] == "A-B":
        record["distance"] = rng.choice([INF, -INF])
    if rng.random() < 1 / 3:
        record |= HOT_FLIGHT
    return record


def _make_airports(rng: random.Random) -> list[dict]:
    entries = [
        {
            "row_id": row_id,
            "type": _maybe_edge_case(
                rng,
                "large_airport",
                ["small_airport", "heliport", None, "Large_Airport"],
                0.3,
            ),
            "name": _maybe_edge_case(
                rng, f'Field "{row_id}", North', [None, "", "n" * 256], 0.3
            ),
            "latitude_deg": _maybe_edge_case(
                rng, rng.uniform(20, 60), [None, NAN], 0.3
            ),
            "longitude_deg": rng.choice(
                [-82.5, -82.6, -120.0, -67.5, 170.0, 181.0, None, NAN]
            ),
            "elevation_ft": _maybe_edge_case(rng, 10.0, [None, NAN]),
            "iso_country": _maybe_edge_case(rng, "US", ["CA", "us", None], 0.2),
            "iso_region": rng.choice(["US-QA", "US-U-A", "US-", "US", None]),
            "municipality": _maybe_edge_case(rng, " Town ", [None, ""], 0.3),
            "iata_code": rng.choice([*AIRPORTS[4:], None, " ", "\u2003\t"]),
        }
        for row_id in rng.sample(range(10, 200), 30)
    ]
    valid_airport = {
        "type": "medium_airport",
        "iso_country": "US",
        "iso_region": "US-ZZ",
        "latitude_deg": 40.0,
    }
    return entries + [
        {
            **valid_airport,
            "row_id": row_id,
            "iata_code": code,
            "longitude_deg": longitude,
        }
        for row_id, (code, longitude) in enumerate(
            zip(AIRPORTS, (-120.0, -67.5, -82.5, -90.0))
        )
    ]


def _make_reading(rng: random.Random) -> dict:
    defaults = {
        "temperature": float(rng.randint(-20, 35)),
        "precipitation": rng.choice([0.0, 0.0, 0.1, 0.2, 0.5, 1.0, 1000.0]),
        "windspeed": rng.choice([-1.0, 0.0, 10.0, 20.0, 30.0, 30.1]),
        "cloudcover": float(rng.randint(0, 100)),
        "weathercode": rng.choice([0.0, 3.0, 50.0, 51.0, 95.0]),
    }
    reading = {
        "airport_code": rng.choice(["HUBA", "HUBB", "huba", "NOFLIGHTS"]),
        "fl_date": date.fromisoformat(rng.choice(DAYS)),
        "dep_hour": rng.choice([0, 1, 2, 3, 7, 8, 9, 11, 22, 23]),
        **{
            name: _maybe_edge_case(rng, defaults[name], [None, NAN], 0.15)
            for name in WEATHER_MEASURES
        },
    }
    if rng.random() < 0.05:
        reading |= dict.fromkeys(WEATHER_MEASURES, NAN)
    if rng.random() < 1 / 3:
        reading |= {"airport_code": "HUBA", "fl_date": date(2022, 1, 1), "dep_hour": 8}
    return reading


def make_response_body(
    start: date, hours: int = 30, value: float = 60.0, **overrides
) -> str:
    """Build a weather archive response body that is valid by default. ``overrides`` replace its hourly arrays."""
    midnight = datetime.combine(start, datetime.min.time())
    times = [
        (midnight + timedelta(hours=hour)).isoformat(timespec="minutes")
        for hour in range(hours)
    ]
    hourly = {
        "time": times,
        **{name: [value] * hours for name in HOURLY_VARIABLES},
        **overrides,
    }
    return json.dumps(
        {"latitude": 40.0, "hourly": hourly, "note": {"hourly": "ignored"}}
    )


def _make_responses(rng: random.Random) -> list[dict]:
    responses = []
    for response_id in rng.sample(range(1000), 150):
        start = date.fromisoformat(rng.choice(DAYS))
        valid_body = make_response_body(start, value=float(rng.randint(0, 99)))
        edge_case_bodies = [
            *(
                None,
                "",
                "null",
                "[]",
                "{}",
                "<html>busy</html>",
                valid_body[:-9],
                valid_body + " x",
                valid_body + valid_body,
                f"[{valid_body}]",
            ),
            *(
                '{"hourly": null}',
                '{"hourly": {}}',
                '{"hourly": []}',
                '{"hourly": {"other": [1]}}',
            ),
            valid_body.replace('"', "'"),
            make_response_body(start, 0),
            make_response_body(start, 2, cloudcover=[None, 7]),
            make_response_body(start, 2, cloudcover=[1]),
            make_response_body(start, 2, cloudcover=None),
            make_response_body(start, 2, cloudcover=["1", 2]),
            make_response_body(start, 2, cloudcover=[True, 2]),
            make_response_body(start, 2, time=[f"{start}T08:00", f"{start}T08:30"]),
            make_response_body(start, 2, time=[f"{start}T08:00", None]),
            make_response_body(start, 2, time=[f"{start}T08:00", f"{start}T24:00"]),
            make_response_body(start, 2, time=[f"{start}T08:00", "2022-02-30T01:00"]),
        ]
        responses.append(
            {
                "response_id": response_id,
                "airport_code": rng.choice(["PEND", "WAIT", "HUBA", "ELSEWHERE"]),
                "start_date": start,
                "end_date": start + timedelta(days=1),
                "http_status": _maybe_edge_case(
                    rng, 200, [429, 429, 400, 503, None], 0.3
                ),
                "body": _maybe_edge_case(rng, valid_body, edge_case_bodies, 0.7),
            }
        )
    return responses


def _make_scores(rng: random.Random) -> list[dict]:
    edge_case_probs = [
        None,
        [],
        [0.5, 0.5],
        [0.2, None, 0.4, 0.4],
        [1.5, 0.0, 0.0, 0.0],
        [NAN] * 4,
        [0.0] * 4,
    ]
    scores = [
        {
            "score_id": score_id,
            "model_version": _maybe_edge_case(
                rng, rng.choice(["v1", "V1"]), [f"once {score_id}"], 0.02
            ),
            "fl_date": date.fromisoformat(rng.choice(DAYS)),
            "airline_code": rng.choice([*AIRLINES, None]),
            "origin": rng.choice([*AIRPORTS[:5], None]),
            "dest": "HUBB",
            "dep_hour": rng.choice([0, 8, 24, None]),
            "actual_delay": rng.choice(
                [-5.0, 0.0, 14.5, 15.0, 45.0, 119.0, 120.0, None, NAN]
            ),
            "delay_prob": _maybe_edge_case(
                rng, round(rng.random(), 2), [0.0, 0.5, 1.0, None, NAN, -0.1, 1.1], 0.2
            ),
            "bracket_probs": _maybe_edge_case(
                rng,
                [rng.choice([0.0, 0.25, 0.5]) for _ in range(4)],
                edge_case_probs,
                0.2,
            ),
        }
        for score_id in rng.sample(range(2000), 400)
    ]
    return scores + rng.sample(scores, 30) + [scores[0]] * 200


def _format_csv_field(rng: random.Random, value) -> str:
    text = (
        rng.choice(["", "NA", "null", "None"])
        if value is None or value != value
        else str(value).replace("\n", " ")
    )
    needs_quotes = '"' in text or "," in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _make_csv_file(rng: random.Random, columns: list[str], num_rows: int) -> str:
    header = ",".join(
        _format_csv_field(rng, rng.choice([name, name.upper()])) for name in columns
    )
    rows = [""] * rng.randint(0, 2) + [header]
    for _ in range(num_rows):
        record = _make_flight(rng)
        if rng.random() < 0.1:
            record[rng.choice(["fl_number", "distance"])] = rng.choice(
                ["41B", "1,204", "1.0", "+7", "99999999999"]
            )
        line = ",".join(
            _format_csv_field(rng, record.get(name, "extra")) for name in columns
        )
        rows.append(
            _maybe_edge_case(
                rng,
                line,
                ["", " ", line + ",", line[:40], '"' + line, line + '"', 'x"y' + line],
                0.15,
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(rows)
        + rng.choice(["", line_ending])
    )


def _make_flight_files(rng: random.Random) -> list[dict]:
    columns = list(FLIGHT_RECORD)
    contents = [
        _make_csv_file(rng, columns, 1100),
        *(
            _make_csv_file(rng, rng.sample([*columns, "remark", "remark"], 34), 40)
            for _ in range(6)
        ),
        *("", "\ufeff", "\n\r\n", "just text", _make_csv_file(rng, columns, 0)),
        ",".join(columns) + ',"open quote\n',
        _make_csv_file(rng, columns[2:], 5),
        _make_csv_file(rng, [*columns, "origin"], 5),
        _make_csv_file(rng, [*columns[1:], "origin"], 5),
    ]
    rng.shuffle(contents)
    files = [
        {"file_id": 3 * n, "file_name": f"part {n}.csv", "content": text}
        for n, text in enumerate(contents)
    ]
    redelivered_files = [
        {
            **file,
            "file_id": file["file_id"] + id_offset,
            "content": _make_csv_file(rng, columns, 5),
        }
        for file, id_offset in zip(files, (1, 100, 200))
    ]
    return files + redelivered_files


def model_trees(rng: random.Random, inputs=INPUTS, rounds: int = 5) -> list[dict]:
    """Generate random trees with few features, so paths repeat them, and thresholds that often equal data values."""
    model_outputs = [("binary", 0)] + [("bracket", class_no) for class_no in (0, 1, 3)]
    trees = []
    for round_no in range(1, rounds + 1):
        for model_name, class_no in model_outputs:
            nodes = []
            features = [
                *rng.sample(list(inputs), 3),
                *(name for name in ("distance", "dep_hour") if name in inputs),
            ]
            _grow_tree(
                rng, nodes, features, depth=0 if round_no == 2 else 6, cover=1024.0
            )
            trees.append(
                {
                    "model_name": model_name,
                    "round_no": 2 * round_no,
                    "class_no": class_no,
                    "nodes": nodes,
                }
            )
    rng.shuffle(trees)
    return [{"tree_id": tree_id, **tree} for tree_id, tree in enumerate(trees)]


def _grow_tree(
    rng: random.Random, nodes: list, features: list[str], depth: int, cover: float
) -> int:
    node_index = len(nodes)
    nodes.append({"leaf_value": rng.uniform(-1, 1), "cover": cover})
    if depth and (node_index == 0 or rng.random() < 0.7):
        yes_fraction = rng.choice([0.125, 0.5, 0.75])
        yes_node, no_node = (
            _grow_tree(rng, nodes, features, depth - 1, cover * fraction)
            for fraction in (yes_fraction, 1 - yes_fraction)
        )
        nodes[node_index] = {
            "feature": rng.choice(features),
            "threshold": rng.choice([0.0, 0.5, 1.0, 2.0, 8.0, 500.0]),
            "yes_node": yes_node,
            "no_node": no_node,
            "missing_node": rng.choice([yes_node, no_node]),
            "cover": cover,
        }
    return node_index
