"""Command-line interface for running a job on a directory of tables or a catalog database."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from palate.plans import (
    classification,
    evaluation,
    feature_sets,
    features,
    ingestion,
    model_fits,
    preparation,
    scoring,
    study,
    text,
    tuning,
    upkeep,
)
from palate.settings import CHOICES, DEFAULTS, Settings
from palate.streaming import jobs as streams

_JOB_MODULES = (
    ingestion,
    preparation,
    text,
    features,
    model_fits,
    classification,
    feature_sets,
    tuning,
    study,
    scoring,
    upkeep,
    evaluation,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required parameters are ``spark`` and ``source``."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(function):
                continue
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            if function.__module__ == module.__name__ and required == [
                "spark",
                "source",
            ]:
                jobs[name] = function
    return jobs


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="palate", description="Text classification on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "source", help="a folder of <table>.parquet, or a catalog database"
        )
        command.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        command.add_argument(
            "--shared-dir", help="sets spark.checkpoint.dir, for local runs"
        )
        params = inspect.signature(job).parameters
        if "stream_dir" in params:
            command.add_argument(
                "--stream-dir", help="where the stream keeps progress and table"
            )
        if "model_dir" in params:
            command.add_argument(
                "--model-dir", help="a saved model; else one is trained first"
            )
        if "own_recipe" in params:
            command.add_argument(
                "--own-recipe", action="store_true", help="overrule the winner"
            )
        if "settings" in params:
            for setting, default in dataclasses.asdict(DEFAULTS).items():
                command.add_argument(
                    "--" + setting.replace("_", "-"),
                    type=type(default),
                    default=default,
                    choices=CHOICES.get(setting),
                    help=f"default: {default}",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job named in ``argv``, using the session configured by ``spark-submit``."""
    jobs = find_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    name, source, output = (options.pop(key) for key in ("job", "source", "output"))
    shared_dir = options.pop("shared_dir")
    overrides = {
        key: options.pop(key) for key in dataclasses.asdict(DEFAULTS) if key in options
    }
    if overrides:
        options["settings"] = Settings(**overrides)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("palate").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"palate {name}").config(
        "spark.ui.enabled", "false"
    )
    if shared_dir:
        builder = builder.config("spark.checkpoint.dir", shared_dir)
    result = jobs[name](builder.getOrCreate(), source, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
