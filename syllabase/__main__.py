"""Command line: `python -m syllabase JOB --source FOLDER [--warehouse FOLDER] [--day DATE]`."""

import argparse
import inspect
import logging
from datetime import date, datetime
from fractions import Fraction
from types import NoneType
from typing import get_args

from syllabase.catalog import MARTS
from syllabase.jobs import jobs
from syllabase.session import start_session
from syllabase.sources.warehouse import Table


def mart(name: str) -> Table:
    """Look up a mart table by name."""
    for table in MARTS:
        if table.name == name:
            return table
    raise ValueError(name)


# argparse settings for each job parameter exposed on the command line.
OPTIONS = {
    "source": {"help": "the landing folder"},
    "warehouse": {"help": "the folder of the stored tables"},
    "day": {
        "type": date.fromisoformat,
        "help": "load only what was fetched on this date",
    },
    "academic_year": {"help": "for example 2022/2023"},
    "years": {"type": int, "nargs": "+", "help": "the intakes to show"},
    "grains": {"nargs": "+", "help": "any of Минута, Час, День and Неделя"},
    "grain": {"help": "one of Минута, Час, День and Неделя"},
    "intake": {"type": int, "help": "the intake year"},
    "excluded_status": {"help": "leave out disciplines in this status"},
    "threshold": {"type": Fraction, "help": "the least overlap, for example 4/5"},
    "share": {
        "type": Fraction,
        "help": "the least share of plan records, for example 0.02",
    },
    "mart": {"type": mart, "help": ", ".join(table.name for table in MARTS)},
    "export": {"help": "the folder to export to"},
    "files_per_batch": {
        "type": int,
        "help": "the most landed files to fold in at a time",
    },
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "use only what was known before this",
    },
    "replays": {"type": int, "help": "the number of earlier dates to learn from"},
    "folder": {"help": "the folder of unit lists, as the source sends them"},
    "changed": {"nargs": "+", "help": "the names of the tables that have changed"},
    "model_folder": {"help": "a new folder to save the model in"},
}


class _Parser(argparse.ArgumentParser):
    def parse_args(self, args=None, namespace=None) -> argparse.Namespace:
        """Parse arguments, requiring --source or --warehouse for jobs that accept either."""
        options = vars(parsed := super().parse_args(args, namespace))
        if "source" in options and not (options["source"] or options.get("warehouse")):
            self.error(f"{parsed.job} needs --source or --warehouse")
        return parsed


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per job parameter in OPTIONS."""
    parser = _Parser(prog="syllabase", description="Run a warehouse job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in OPTIONS:
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    has_default = parameter.default is not parameter.empty
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default if has_default else None,
        required=not has_default and NoneType not in get_args(parameter.annotation),
        **OPTIONS[parameter.name],
    )


def main(argv: list[str] | None = None) -> None:
    """Run a job and show the first rows of its result, or write the full result as Parquet."""
    arguments = vars(build_parser().parse_args(argv))
    job = jobs()[arguments.pop("job")]
    output_path = arguments.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("syllabase").setLevel(logging.INFO)
    result_df = job(start_session(), **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=40)


if __name__ == "__main__":
    main()
