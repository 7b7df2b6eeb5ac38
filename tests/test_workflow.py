"""Tests for the end-to-end workflow, stage reruns and the CLI."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tarmac import cli
from tarmac.ml.training import BoostingSettings
from tarmac.plans.catalog import all_jobs
from tarmac.plans.ingest.jobs import open_warehouse
from tarmac.plans.inputs import Inputs
from tarmac.plans.workflow.stages import STAGES, StageError, Workflow
from tarmac.schemas import INPUT_TABLES
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    flight_records,
    write_tables,
)


def copy_without_rejected_rows(data_dir: str, target_dir: Path) -> str:
    """Copy the input tables, keeping only the flights and airports that pass warehouse validation."""
    valid_row_filters = {
        "raw_flights": pc.field("row_id").isin(
            run_reference_sql(data_dir, "loaded_flights")["row_id"]
        ),
        "raw_airports": pc.field("iata_code").isin(
            run_reference_sql(data_dir, "loaded_airports")["airport_code"]
        ),
    }
    for name in INPUT_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            (
                table.filter(valid_row_filters[name])
                if name in valid_row_filters
                else table
            ),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.fixture
def stages_run(monkeypatch) -> list[str]:
    """Replace each stage with a stub that records its name when called."""
    executed_stages = []
    for stage in STAGES:
        monkeypatch.setattr(
            Workflow, stage, lambda workflow, stage=stage: executed_stages.append(stage)
        )
    return executed_stages


def test_stages_rerun_when_settings_or_upstream_stages_change(
    spark, folder, stages_run
):
    def make_workflow(rounds: int) -> Workflow:
        stages_run.clear()
        return Workflow(Inputs(spark, "anywhere"), folder, BoostingSettings(rounds))

    make_workflow(5).run()
    assert stages_run == list(STAGES)
    make_workflow(5).run()
    assert stages_run == []
    make_workflow(6).run()
    assert stages_run == ["train", "explain", "export"]
    make_workflow(6).run_stage("weather")
    make_workflow(6).run()
    assert stages_run == ["train", "explain", "export"]


def test_stages_rerun_when_input_file_or_archive_url_changes(
    spark, folder, tmp_path, stages_run
):
    def run(archive_url: str, **changed_tables: list[dict]) -> list[str]:
        stages_run.clear()
        Workflow(
            Inputs(spark, write_tables(tmp_path, **changed_tables)),
            folder,
            archive_url=archive_url,
        ).run()
        return stages_run

    assert run(
        "https://a.invalid", raw_flights=flight_records({}), weather_cache=[]
    ) == list(STAGES)
    assert run("https://a.invalid") == []
    assert run("https://a.invalid", raw_flights=flight_records({}, {})) == list(STAGES)
    assert run("https://a.invalid", weather_responses=[]) == [
        "weather",
        "train",
        "explain",
        "export",
    ]
    assert run("https://b.invalid") == ["weather", "train", "explain", "export"]


def test_run_stage_requires_upstream_stages(spark, folder, stages_run):
    with pytest.raises(StageError, match="'clean' has to run first"):
        Workflow(Inputs(spark, "anywhere"), folder).run_stage("train")


@pytest.fixture
def command(spark, tiny_dir, folder, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([*args, "--input", tiny_dir, "--output", folder.path])


def test_cli_runs_a_job_with_parameters(command, folder):
    command("job", "flight_sample", "size=7")
    assert (folder / "results/flight_sample").read().count() == 7
    with pytest.raises(SystemExit, match="takes these parameters: size, seed"):
        command("job", "flight_sample", "rows=7")


def test_cli_runs_a_single_stage(command, tiny_dir, folder):
    command("run", "--stage", "clean")
    assert_same_rows(
        (folder / "clean_airports").read(),
        run_reference_sql(tiny_dir, "clean_airports"),
    )
    with pytest.raises(SystemExit, match="'load' has to run first"):
        command("run", "--stage", "features")


def test_cli_lists_every_job(capsys):
    cli.main(["jobs"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())
