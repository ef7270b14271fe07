"""Run a job by name: ``python -m riskloom JOB --config FILE``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from riskloom import plans, streaming
from riskloom.config import Config
from riskloom.session import build_session
from riskloom.workspace import Workspace


def jobs() -> dict[str, Callable]:
    """Discover public functions with a ``(spark, config)`` signature in the batch and streaming modules."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                ) == ["spark", "config"]:
                    jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "riskloom", epilog=f"jobs:\n{jobs_help}", formatter_class=formatter
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("--config", help="a YAML file like config.example.yaml")
    parser.add_argument(
        "--data-dir",
        help="the folder of the input tables, in place of the configured one",
    )
    parser.add_argument(
        "--output-dir",
        help="the folder for the outputs, in place of the configured one",
    )
    parser.add_argument(
        "--save-result",
        action="store_true",
        help="also write the result to OUTPUT_DIR/JOB/result",
    )
    args = parser.parse_args(argv)
    if not args.config and not args.data_dir:
        parser.error("give --config or --data-dir")

    dir_overrides = {
        name: getattr(args, name)
        for name in ("data_dir", "output_dir")
        if getattr(args, name)
    }
    config = (
        Config.load(args.config, **dir_overrides)
        if args.config
        else Config(**dir_overrides)
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    workspace = Workspace(build_session(), config, args.job)
    logging.getLogger(__name__).info("outputs go to %s", workspace.config.output_dir)
    result_df = jobs_by_name[args.job](workspace.spark, workspace.config)
    (
        workspace.snapshot("result").replace(result_df)
        if args.save_result
        else result_df
    ).show()
