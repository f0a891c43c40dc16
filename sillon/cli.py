"""Command-line interface: ``python -m sillon JOB FOLDER [options]``, with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from sillon.operators.learners import TrainingSettings
from sillon.plans import (
    audit,
    batches,
    chat,
    evaluation,
    evidence,
    experiments,
    exploration,
    predictions,
    preparation,
    quality,
    training,
)
from sillon.session import session_builder
from sillon.streaming import chat as live_chat
from sillon.streaming import monitors, scoring

JOB_MODULES = (
    quality,
    exploration,
    preparation,
    experiments,
    training,
    evaluation,
    evidence,
    predictions,
    batches,
    audit,
    chat,
    monitors,
    scoring,
    live_chat,
)

# argparse settings for each optional job parameter.
OPTIONS = {
    "output_dir": {
        "help": "folder to publish in; name it again to replace or to resume"
    },
    "models_dir": {"help": "folder of the model release to use"},
    "index_dir": {"help": "folder in which index_history stored the history to search"},
    "files_dir": {"help": "folder of raw CSV files"},
    "tokenizer_dir": {
        "help": "folder of vocabulary files; by default that in TOKENIZER_DIR"
    },
    "request_ids": {
        "nargs": "+",
        "type": int,
        "help": "requests whose reports to fetch",
    },
    "k": {"type": int, "help": "number of nearest cases"},
    "counts": {
        "nargs": "+",
        "type": int,
        "help": "numbers of nearest cases to compare",
    },
    "anchored": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to blend in history",
    },
    "reports_dir": {"help": "folder in which the scenarios were published"},
    "threshold": {
        "type": float,
        "help": "lowest probability that counts as a good harvest",
    },
    "reach": {"type": float, "help": "share of the exact search radius to cover"},
    "provinces": {"nargs": "*", "help": "provinces to keep; none keeps all"},
    "crops": {"nargs": "*", "help": "crops to keep; none keeps all"},
    "years": {"nargs": 2, "type": int, "help": "first and last year to keep"},
    "line_breaks": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether cells may hold line breaks; if not, large files need no shuffle",
    },
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
}
MODEL_SIZE_PARAMS = (
    "tree_depth",
    "tree_bins",
    "forest_trees",
    "forest_depth",
    "forest_bins",
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that require only a session and a directory and return a DataFrame."""

    def is_job(function: Callable[..., object]) -> bool:
        signature = inspect.signature(function)
        required = [p for p in signature.parameters.values() if p.default is p.empty]
        return len(required) == 2 and signature.return_annotation is DataFrame

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's parameters."""
    parser = argparse.ArgumentParser(
        "sillon", description="Runs one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="folder that holds the job's input")
        subparser.add_argument(
            "--save", help="new folder for the result; else its top is printed"
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                subparser.add_argument(_to_cli_flag(parameter), **OPTIONS[parameter])
            elif parameter == "settings":
                for size_param in MODEL_SIZE_PARAMS:
                    default = getattr(TrainingSettings, size_param)
                    subparser.add_argument(
                        _to_cli_flag(size_param), type=int, help=f"default: {default}"
                    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and save or print its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("folder")
    save_path = options.pop("save", None)
    if overrides := {
        name: options.pop(name) for name in MODEL_SIZE_PARAMS if name in options
    }:
        options["settings"] = TrainingSettings(**overrides)
    result = job(session_builder().getOrCreate(), input_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
