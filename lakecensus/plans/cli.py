"""Command-line interface to list the plans, or run one and write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakecensus.plans import (
    budgets,
    catalog,
    embedded,
    inventories,
    lookalikes,
    personal_values,
    profiles,
    protection,
    reports,
    reviews,
    rules,
    streams,
    structure,
)
from lakecensus.sources import files

_TOPICS = (
    reports,
    inventories,
    structure,
    embedded,
    budgets,
    profiles,
    personal_values,
    protection,
    rules,
    reviews,
    catalog,
    lookalikes,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans (the public functions of the topic modules), keyed by name."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Write a plan's rows to ``OUTPUT/result`` as Parquet, and other output to ``OUTPUT/files``."""
    plans = all_plans()
    descriptions = (f"  {name}\n      {plan.__doc__}" for name, plan in plans.items())
    parser = argparse.ArgumentParser(
        prog="python -m lakecensus.plans",
        description="Run one ready-made query over a lake.",
        epilog="plans:\n" + "\n".join(descriptions),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=plans, metavar="PLAN", help="one of the plans below"
    )
    parser.add_argument(
        "lake_dir", metavar="LAKE", help="folder with a <table>.parquet per table"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.getOrCreate()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    plan, plan_kwargs = plans[args.plan], {}
    if "output_dir" in inspect.signature(plan).parameters:
        plan_kwargs["output_dir"] = f"{args.output}/files"
    plan(spark, args.lake_dir, **plan_kwargs).write.parquet(f"{args.output}/result")
