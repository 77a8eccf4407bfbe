"""Command-line interface: ``python -m textinfer <command> --help``.

Each command's options are generated from the parameters of its job function. Tables and saved
models are passed as paths.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textinfer.jobs import (
    any_model,
    daily_scores,
    summaries,
    summary_table,
    topics,
    tweets,
)
from textinfer.jobs.backlog import summarize_backlog
from textinfer.models.topic_model import TopicModel
from textinfer.plans.catalogue import run_query
from textinfer.session import build_session
from textinfer.sources.tables import read_table
from textinfer.streaming import inboxes

JOBS: tuple[Callable, ...] = (
    summaries.summarize_table,
    summaries.summarize_whole_documents,
    summaries.summarize_split,
    summaries.validate_staging,
    summarize_backlog,
    summary_table.update_summaries,
    tweets.normalize_table,
    tweets.build_batches,
    tweets.publish_encoder,
    tweets.embed_table,
    tweets.embed_tensors,
    topics.package_topic_model,
    topics.score_table,
    topics.answer_requests,
    topics.calibrate,
    topics.train_and_predict,
    daily_scores.load_daily_scores,
    any_model.apply_model,
    any_model.score_by_name,
    inboxes.follow_articles,
    inboxes.follow_updates,
    inboxes.follow_tweets,
    inboxes.follow_by_name,
    inboxes.follow_topic_counts,
    inboxes.follow_tensors,
    run_query,
)

_READERS_BY_TYPE = {DataFrame: read_table, TopicModel: TopicModel.load}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = {}
    if parameter.default is parameter.empty:
        options["required"] = True
    else:
        options.update(default=parameter.default, help="default: %(default)s")
    if parameter.annotation is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif parameter.annotation in (int, float):
        options["type"] = parameter.annotation
    elif parameter.annotation in _READERS_BY_TYPE:
        options["metavar"] = "PATH"
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    program: str = "textinfer",
    description: str = "Text inference jobs on Spark.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        name = job.__name__.replace("_", "-")
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(options, parameter.name)
    reader = _READERS_BY_TYPE.get(parameter.annotation)
    return reader(spark, value) if reader else value


def run_job(options: argparse.Namespace) -> None:
    logging.basicConfig()
    logging.getLogger("textinfer").setLevel(logging.INFO)
    spark = build_session()
    parameters = inspect.signature(options.job).parameters
    result = options.job(
        **{name: _resolve_argument(spark, p, options) for name, p in parameters.items()}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    run_job(build_parser().parse_args(argv))
