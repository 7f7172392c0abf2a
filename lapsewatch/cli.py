"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from lapsewatch.models.matching import Matching
from lapsewatch.operators.patterns import Mining
from lapsewatch.plans import (
    behaviour,
    care,
    deployment,
    features,
    intake,
    measures,
    monitoring,
    population,
    quality,
    risk,
    therapy,
    training,
    upkeep,
)
from lapsewatch.plans.stages import StageFailed
from lapsewatch.session import get_session
from lapsewatch.streaming import jobs as streams
from lapsewatch.study import ModelSettings, Windows

log = logging.getLogger(__name__)

_JOB_MODULES = (
    training,
    deployment,
    intake,
    quality,
    upkeep,
    measures,
    features,
    therapy,
    population,
    care,
    behaviour,
    risk,
    monitoring,
    streams,
)


def _date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _dataclass_option(dataclass_type: type, example: str) -> dict:
    """Return argparse kwargs for an option that parses `name=value,name=value` into a dataclass."""
    field_types = {field.name: field.type for field in fields(dataclass_type)}

    def settings(text: str) -> object:
        overrides = dict(pair.split("=") for pair in text.split(","))
        if unknown := overrides.keys() - field_types.keys():
            raise argparse.ArgumentTypeError(
                f"{sorted(unknown)} are not among {list(field_types)}"
            )
        return dataclass_type(
            **{name: field_types[name](value) for name, value in overrides.items()}
        )

    return {"type": settings, "help": f"such as {example}"}


_DATE_OPTION = {"type": _date, "metavar": "DATE"}

# Maps each job parameter to its CLI flag and argparse kwargs.
_OPTIONS = {
    "input_dir": ("--input", {"metavar": "DIR", "help": "folder of the input tables"}),
    "output_dir": (
        "--output",
        {"metavar": "DIR", "help": "folder for what the job stores"},
    ),
    "as_of": (
        "--as-of",
        {**_DATE_OPTION, "help": "anchor date, as yyyy-mm-dd or 'today'"},
    ),
    "first_day": (
        "--first-day",
        {**_DATE_OPTION, "help": "first day of the observation period"},
    ),
    "last_day": (
        "--last-day",
        {**_DATE_OPTION, "help": "last day of the observation period"},
    ),
    "anchors": (
        "--anchors",
        {**_DATE_OPTION, "nargs": "+", "help": "anchor dates to build"},
    ),
    "months": (
        "--months",
        {**_DATE_OPTION, "nargs": "+", "help": "a day of each month to rewrite"},
    ),
    "seed": ("--seed", {"type": int, "help": "seed of splits, samples and fits"}),
    "share": (
        "--share",
        {"type": float, "help": "share of all fills from which an id is heavy"},
    ),
    "settings": (
        "--settings",
        _dataclass_option(ModelSettings, "feature_days=365,depth=4"),
    ),
    "windows": (
        "--windows",
        _dataclass_option(Windows, "feature_days=365,label_days=60"),
    ),
    "mining": ("--mining", _dataclass_option(Mining, "max_gap_days=60,min_share=0.05")),
    "matching": (
        "--matching",
        _dataclass_option(Matching, "max_days_apart=5,min_probability=0.9"),
    ),
    "window_days": (
        "--window-days",
        {"type": int, "nargs": "+", "help": "look-backs to try"},
    ),
    "loss_weights": (
        "--loss-weights",
        {"type": float, "nargs": "+", "help": "values of C to try"},
    ),
    "depths": ("--depths", {"type": int, "nargs": "+", "help": "forest depths to try"}),
    "cost_ratio": (
        "--cost-ratio",
        {"type": float, "help": "outreaches that a missed lapse costs"},
    ),
    "threshold": (
        "--threshold",
        {"type": float, "help": "risk above which a patient is flagged"},
    ),
    "budget_share": (
        "--budget-share",
        {"type": float, "help": "share of scores to follow up"},
    ),
    "recall_floor": (
        "--recall-floor",
        {"type": float, "help": "least recall of any age band"},
    ),
    "penalty": (
        "--penalty",
        {"type": float, "help": "squared error that a segment must save"},
    ),
    "iterations": ("--iterations", {"type": int, "help": "passes that fit the model"}),
    "max_days_apart": (
        "--max-days-apart",
        {"type": int, "help": "between reports of one fill"},
    ),
    "buckets": ("--buckets", {"type": int, "help": "buckets of the stored tables"}),
    "overdue_days": (
        "--overdue-days",
        {"type": int, "help": "days past due that raise an alert"},
    ),
    "max_lag_days": (
        "--max-lag-days",
        {"type": int, "help": "days that a claim may come late"},
    ),
    "batches": (
        "--batches",
        {"type": int, "help": "batches in which to work off the backlog"},
    ),
    "state_partitions": (
        "--state-partitions",
        {"type": int, "help": "fixed by the first run"},
    ),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are `spark` and `input_dir`, by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the selected `job` and its arguments."""
    parser = argparse.ArgumentParser(
        "lapsewatch", description="Medication adherence on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag, option_kwargs = _OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=argparse.SUPPRESS,
                **option_kwargs,
            )
        subparser.add_argument(
            "--save", metavar="DIR", help="new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, save its result or show its first rows, and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    job, save_dir, master = (arguments.pop(name) for name in ("job", "save", "master"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    try:
        result = job(get_session(master), **arguments)
    except (StageFailed, OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    if save_dir:
        result.write.parquet(save_dir, mode="errorifexists")
    else:
        result.show(30, truncate=40)
    return 0
