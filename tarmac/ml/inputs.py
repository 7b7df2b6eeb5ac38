"""Model inputs: 23 features, two labels and the class weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import BRACKETS
from tarmac.functions.numeric import map_labels
from tarmac.schemas import require_columns

# Feature columns in model input order, mapped to their dashboard display names.
INPUT_NAMES = {
    "dep_hour": "Departure Hour",
    "day_of_week": "Day of Week",
    "month": "Month",
    "season": "Season",
    "day_of_month": "Day of Month",
    "distance": "Flight Distance",
    "crs_elapsed_time": "Scheduled Flight Duration",
    "airline_code_enc": "Airline",
    "origin_enc": "Origin Airport",
    "dest_enc": "Destination Airport",
    "airline_delay_rate": "Airline Delay Rate",
    "route_delay_rate": "Route Delay Rate",
    "congestion_score": "Airport Congestion",
    "is_holiday": "Holiday Period",
    "time_of_day": "Time of Day",
    "route_frequency": "Route Frequency",
    "year": "Year",
    "temperature": "Temperature",
    "precipitation": "Precipitation",
    "windspeed": "Wind Speed",
    "cloudcover": "Cloud Cover",
    "weathercode": "Weather Condition",
    "is_severe_weather": "Severe Weather Flag",
}
INPUTS = tuple(INPUT_NAMES)
INPUTS_WITHOUT_WEATHER = INPUTS[: INPUTS.index("temperature")]
LABELS = ("is_delayed", "delay_bracket")


def model_inputs(enriched: DataFrame) -> DataFrame:
    """Select each flight's row id, features and labels, raising an error that lists any missing columns."""
    columns = ["row_id", *INPUTS, *LABELS]
    require_columns(enriched, columns, "the enriched feature matrix")
    return enriched.select(*columns)


def bracket_sizes(rows: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty delay bracket."""
    counts = rows.agg(
        *[F.count_if(F.col("delay_bracket") == bracket) for bracket in BRACKETS]
    ).first()
    return {bracket: count for bracket, count in zip(BRACKETS, counts) if count}


def class_weights(counts: dict[int, int]) -> dict[str, dict[int, float]]:
    """Compute the binary and multiclass weights for each non-empty bracket; see ``with_class_weights``."""
    total = sum(counts.values())
    on_time = counts.get(0, 0)
    return {
        "binary_weight": {
            bracket: on_time / (total - on_time) if bracket else 1.0
            for bracket in counts
        },
        "bracket_weight": {
            bracket: total / (len(counts) * count) for bracket, count in counts.items()
        },
    }


def with_class_weights(
    rows: DataFrame, counts: dict[int, int] | None = None
) -> DataFrame:
    """Add balanced class weight columns. ``counts`` defaults to ``bracket_sizes(rows)``.

    ``binary_weight`` scales delayed flights to the same total weight as on-time flights. ``bracket_weight``
    gives each non-empty bracket the same total weight, with all weights summing to the row count.
    """
    weights = class_weights(bracket_sizes(rows) if counts is None else counts)
    bracket = F.col("delay_bracket")
    return rows.withColumns(
        {
            name: map_labels(bracket, mapping).cast("double")
            for name, mapping in weights.items()
        }
    )
