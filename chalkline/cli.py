"""Run a job on a folder of input tables, or list the jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from chalkline.models.release import ServingModel
from chalkline.plans.catalog import discover_jobs
from chalkline.runtime import build_session
from chalkline.sources.stores import write_table

_JOB_OPTIONS = (
    "seasons",
    "run_id",
    "plays_csv",
    "odds_json",
    "teams_csv",
    "form_games",
    "trials",
    "since",
    "until",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``chalkline`` command-line interface."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    if args.command == "restore":
        serving_model = ServingModel(
            build_session(args.master), f"{args.output}/serving_model"
        )
        serving_model.restore(args.version)
        return

    job = discover_jobs().get(args.job)
    if job is None:
        parser.error(f"there is no job named {args.job}; see 'chalkline list'")
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name))
    }
    for name in job_kwargs.keys() - job_params.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data, **job_kwargs)
    if args.output:
        write_table(result_df, f"{args.output}/results/{args.job}")
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and what they do")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--output", help="folder for results; without it the first rows are shown"
    )
    run.add_argument(
        "--seasons", type=int, nargs="+", help="seasons to export and train on"
    )
    run.add_argument(
        "--run-id", help="name of a weekly run; a new one rebuilds every stage"
    )
    run.add_argument(
        "--plays-csv", help="wide play-by-play CSV, in place of the plays table"
    )
    run.add_argument(
        "--odds-json", help="saved answer of the odds feed, in place of its table"
    )
    run.add_argument(
        "--teams-csv", help="CSV of team_name and team, in place of the teams table"
    )
    run.add_argument(
        "--form-games", type=int, help="games in the rolling means of tuned features"
    )
    run.add_argument(
        "--trials", type=int, help="times that a projection plays the games out"
    )
    run.add_argument(
        "--since", type=date.fromisoformat, help="first day of the runs to backfill"
    )
    run.add_argument(
        "--until", type=date.fromisoformat, help="last day of the runs to backfill"
    )
    restore = commands.add_parser("restore", help="put a replaced model back into use")
    restore.add_argument(
        "--output", required=True, help="folder that the model was released to"
    )
    restore.add_argument(
        "--version", type=int, help="its number; by default the last replaced"
    )
    for command in (run, restore):
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _list_jobs() -> None:
    for module, jobs in groupby(discover_jobs().values(), key=inspect.getmodule):
        print(f"\n{_docstring_summary(module)}")
        for job in jobs:
            print(f"  {job.__name__:27} {_docstring_summary(job)}")


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
