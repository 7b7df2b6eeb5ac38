"""Command-line interface: ``python -m tarmac run | job | jobs``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from tarmac.ml.training import BoostingSettings
from tarmac.plans.catalog import all_jobs, jobs_by_subject
from tarmac.plans.inputs import Inputs
from tarmac.plans.workflow.stages import STAGES, StageError, Workflow
from tarmac.schemas import MissingColumnsError
from tarmac.session import build_session
from tarmac.sources.database import URL_SETTING, Database
from tarmac.storage import Folder


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        StageError,
        MissingColumnsError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"tarmac: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="folder with the input tables, as Parquet or CSV"
    )
    common.add_argument("--output", required=True, help="folder for the results")
    common.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default Spark's own setting",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="tarmac", description="Airline punctuality analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", parents=[common], help="run the unfinished stages of the whole workflow"
    )
    run.add_argument(
        "--stage", choices=STAGES, help="run just this stage, even if it is finished"
    )
    run.add_argument(
        "--rounds",
        type=int,
        default=BoostingSettings.rounds,
        help="boosting rounds (%(default)s)",
    )
    run.add_argument(
        "--archive-url", help="download weather from here, not from recorded answers"
    )
    run.add_argument(
        "--sample-size",
        type=int,
        help="explain and predict only a sample of this many flights",
    )
    run.set_defaults(command=_run_workflow)

    job = subparsers.add_parser(
        "job", parents=[common], help="run one job and store its result as Parquet"
    )
    job.add_argument("name", help="the job, as listed by 'jobs'")
    job.add_argument(
        "options",
        nargs="*",
        type=_parse_key_value,
        metavar="PARAMETER=VALUE",
        help="such as rounds=50",
    )
    job.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _run_workflow(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master, dict(arguments.conf))
    workflow = Workflow(
        Inputs(spark, arguments.input),
        Folder(spark, arguments.output),
        BoostingSettings(arguments.rounds),
        archive_url=arguments.archive_url,
        sample_size=arguments.sample_size,
        database=(
            Database.from_session(spark) if spark.conf.get(URL_SETTING, None) else None
        ),
    )
    if arguments.stage:
        workflow.run_stage(arguments.stage)
    else:
        workflow.run()
        workflow.row_counts().show(truncate=False)


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs().get(arguments.name)
    if job is None:
        raise SystemExit(
            f"tarmac: there is no job {arguments.name!r}; 'jobs' lists them"
        )
    job_params = list(inspect.signature(job).parameters)[2:]
    options = {name: _parse_literal(value) for name, value in arguments.options}
    if options.keys() - job_params:
        raise SystemExit(
            f"tarmac: {arguments.name} takes these parameters: {', '.join(job_params) or 'none'}"
        )
    if "output_dir" in job_params:
        options.setdefault("output_dir", arguments.output)

    spark = build_session(arguments.master, dict(arguments.conf))
    result_dir = Folder(spark, arguments.output) / "results" / arguments.name
    result_dir.store(job(spark, arguments.input, **options)).show()
    print(f"The whole result is in {result_dir.path}")


def _list_jobs(_: argparse.Namespace) -> None:
    for subject, jobs in jobs_by_subject().items():
        print(f"{subject}:")
        for name, job in jobs.items():
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")
