"""Command-line interface to list and run jobs, ask questions and generate sample data."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot import plans
from earshot.plans.answers import answer_free_text_question
from earshot.plans.learning import saved_labellers
from earshot.plans.samples import write_sample_feeds
from earshot.plans.tables import Tables
from earshot.semantic.model import DIMENSIONS, METRICS, TABLES, VocabularyError
from earshot.session import build_session
from earshot.sources.dataset import SourceError
from earshot.sources.synthetic import generate_catalog, generate_customers
from earshot.sources.warehouse import Warehouse
from earshot.streaming.batches import Refresh

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public `earshot.plans` functions taking `(spark, data, ...)`, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_func = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_func
                and name[0] != "_"
                and _parameter_names(member)[:2] == ["spark", "data"]
            ):
                jobs_by_name[name] = member
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:34} {job.__doc__.splitlines()[0]}")
        return
    if options.command == "vocabulary":
        for term in (*TABLES, *METRICS, *DIMENSIONS):
            synonyms = f" (also: {', '.join(term.synonyms)})" if term.synonyms else ""
            print(f"{term.name:22} {term.description}{synonyms}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    try:
        result_df = options.action(build_session(options.master), options)
    except (argparse.ArgumentError, SourceError, VocabularyError) as error:
        parser.error(str(error))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=options.width)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.job]
    job_kwargs = dict(options.set)
    tables, warehouse = _open_tables(spark, options)
    if options.every:
        job_kwargs["refresh"] = Refresh(options.every)
    if options.saved_models:
        if warehouse is None:
            raise argparse.ArgumentError(None, "--saved-models needs a --warehouse.")
        job_kwargs["labellers"] = saved_labellers(warehouse)
    job_params = _parameter_names(job)[2:]
    if unknown := [name for name in job_kwargs if name not in job_params]:
        raise argparse.ArgumentError(
            None, f"{options.job} takes {job_params}, not {unknown}."
        )
    if "target" in job_params:
        job_kwargs.setdefault("target", warehouse)
    return job(spark, tables, **job_kwargs)


def _ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return answer_free_text_question(
        spark, _open_tables(spark, options)[0], options.question
    )


def _sample(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    customers_df = generate_customers(spark, options.customers, options.seed)
    return write_sample_feeds(
        customers_df, generate_catalog(spark), options.folder, options.seed
    )


def _open_tables(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Tables, Warehouse | None]:
    root = options.warehouse
    warehouse = Warehouse(spark, root, options.catalog_prefix) if root else None
    return Tables(spark, options.data, warehouse, options.starter_vocabulary), warehouse


def _parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def _setting(text: str) -> tuple[str, object]:
    """Parse `name=value`, trying the value as JSON, then an ISO date, then plain text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master; leave unset under spark-submit")
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument("--rows", type=int, default=20, help="rows to show")
    common.add_argument(
        "--width", type=int, default=40, help="characters per cell, 0 for all"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--data", required=True, help="folder of input tables or CSV files"
    )
    source.add_argument(
        "--warehouse", help="folder in which tables are stored and looked for"
    )
    source.add_argument(
        "--catalog-prefix", help="also publish tables to the Spark catalog"
    )
    source.add_argument(
        "--starter-vocabulary",
        action="store_true",
        help="use small built-in English lists where the data has no lexicon or categories",
    )

    parser = argparse.ArgumentParser(
        prog="earshot", description="Support-call analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")
    commands.add_parser("vocabulary", help="list the tables, metrics and dimensions")

    run = commands.add_parser("run", parents=[source, common], help="run a job")
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )
    run.add_argument(
        "--saved-models",
        action="store_true",
        help="label with the warehouse's newest classifiers",
    )
    run.set_defaults(action=_run)

    ask = commands.add_parser(
        "ask", parents=[source, common], help="ask a question in English"
    )
    ask.add_argument("question")
    ask.set_defaults(action=_ask)

    sample = commands.add_parser(
        "sample", parents=[common], help="write invented CSV feeds"
    )
    sample.add_argument("folder")
    sample.add_argument("--customers", type=int, default=1_000)
    sample.add_argument("--seed", type=int, default=0)
    sample.set_defaults(action=_sample)
    return parser
