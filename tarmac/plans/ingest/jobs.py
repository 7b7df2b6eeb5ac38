"""Jobs that ingest source data into clean, typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import cleaning
from tarmac.plans.inputs import Inputs
from tarmac.sources import deliveries
from tarmac.sources.warehouse import Warehouse
from tarmac.storage import Folder, materialize, output_folder


def clean_airports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the airport dimension: one row per served US airport code, with its name and location."""
    inputs, output = _inputs_and_output(spark, data_dir, output_dir)
    return (output / "clean_airports").store(inputs.airports)


def clean_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write operated flights as typed records with calendar columns and delay labels.

    Operated flights with an unparseable date are written to ``quarantine/undated_flights`` for repair.
    """
    inputs, output = _inputs_and_output(spark, data_dir, output_dir)
    output.write_all(
        {
            "clean_flights": inputs.clean_flights,
            "quarantine/undated_flights": cleaning.undated_flights(inputs.raw_flights),
        }
    )
    return (output / "clean_flights").read(inputs.clean_flights.schema)


def study_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean flights outside the pandemic years, with the columns used by features and reports."""
    return Inputs(spark, data_dir).study_flights


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the warehouse tables, reload clean airports and flights, and count loaded and rejected rows."""
    inputs, output = _inputs_and_output(spark, data_dir, output_dir)
    warehouse = open_warehouse(output)
    warehouse.load(inputs.airports, inputs.clean_flights)
    return warehouse.audit()


def flight_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines from source CSV files as typed raw records, mapping columns by header name.

    Malformed lines are written to ``quarantine/bad_lines`` with their file, line number and text.
    """
    output = output_folder(spark, output_dir)
    files = deliveries.inspect_files(Inputs(spark, data_dir).table("flight_files"))
    lines = materialize(deliveries.parse_lines(files))
    records = deliveries.valid_records(lines)
    output.write_all(
        {"flight_records": records, "quarantine/bad_lines": deliveries.bad_lines(lines)}
    )
    return (output / "flight_records").read(records.schema)


def flight_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source file can be loaded, with its valid and malformed line counts."""
    return deliveries.audit_files(
        deliveries.inspect_files(Inputs(spark, data_dir).table("flight_files"))
    )


def open_warehouse(output: Folder) -> Warehouse:
    return Warehouse(output / "warehouse")


def _inputs_and_output(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Inputs, Folder]:
    output = output_folder(spark, output_dir)
    return Inputs(spark, data_dir, quarantine=output / "quarantine"), output
