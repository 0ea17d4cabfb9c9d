"""Run a corpus job on a folder of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from chalkline.llm.jobs import JOBS
from chalkline.runtime import build_session
from chalkline.sources.stores import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m chalkline.llm`` command-line interface."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="chalkline.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", help="folder for results; without it the first rows are shown"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    job = jobs_by_name[args.job]
    output_args = (
        [args.output] if "output_dir" in inspect.signature(job).parameters else []
    )
    result_df = job(build_session(args.master), args.data, *output_args)
    if args.output:
        write_table(result_df, f"{args.output}/results/{args.job}")
    else:
        result_df.show()


if __name__ == "__main__":
    main()
