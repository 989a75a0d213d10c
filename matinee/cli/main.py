"""CLI argument parsing and entry point. Usage errors exit with code 1, invalid data with 2."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from matinee.cli import commands
from matinee.functions.lines import MOVIE_FLAG, RATING_FLAG
from matinee.operators.reports import DEFAULT_REPORT_SETTINGS
from matinee.plans.user_recommender import PREDICTED_MOVIE
from matinee.recommender.model import TOP_N
from matinee.recommender.settings import ModelSettings
from matinee.runtime import scratch_space
from matinee.session import session_builder
from matinee.sinks.result_store import RESULT_TABLES

_BROKER_HELP = "kafka://host:port, or a folder that holds one folder per topic"


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _format_job_list() -> str:
    entries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in commands.table_jobs().items()
    ]
    return "\n".join(["jobs:", *entries])


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def _add_source_option(parser: argparse.ArgumentParser, flag: str) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="an option of that data source; {table} stands for the table's name",
    )


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mirror", metavar="FORMAT", help="a data source that also gets all rows"
    )
    _add_source_option(parser, "--mirror-option")


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--year", default=DEFAULT_REPORT_SETTINGS.year, help="text to find in titles"
    )
    parser.add_argument(
        "--prefix", default=DEFAULT_REPORT_SETTINGS.prefix, help="start of titles"
    )
    parser.add_argument(
        "--report-user", type=int, default=DEFAULT_REPORT_SETTINGS.userid
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="path to append the rows to")
    parser.add_argument("--format", default="parquet", help="a Spark data source")
    _add_source_option(parser, "--option")


def _add_recommender_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("history", help="files of past rating lines")
    parser.add_argument(
        "movies", help="catalog files, for the titles of recommendations"
    )
    parser.add_argument("user", type=int, help="the user to recommend to")
    parser.add_argument("source", help=_BROKER_HELP)
    parser.add_argument(
        "--movie", type=int, default=PREDICTED_MOVIE, help="movie to predict"
    )
    parser.add_argument("--store", help="default: result-store in spark.checkpoint.dir")
    _add_store_options(parser)


def _parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="matinee", description="Movie-rating reports and recommendations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("create-tables", commands.create_tables, "store")

    publish = add_command("publish", commands.publish)
    publish.add_argument("destination", help=_BROKER_HELP)
    publish.add_argument("file", help="a file, a folder of files or a glob pattern")
    publish.add_argument("topic")
    publish.add_argument("flag", choices=[MOVIE_FLAG, RATING_FLAG])

    consume = add_command("consume", commands.consume, "movies_topic", "ratings_topic")
    _add_recommender_arguments(consume)
    _add_report_options(consume)
    consume.add_argument("--scope", choices=commands.SCOPES, default="cumulative")
    consume.add_argument("--retrain-every", type=int, default=1, metavar="BATCHES")
    consume.add_argument(
        "--from-newest", action="store_true", help="a new job skips old messages"
    )
    consume.add_argument(
        "--strict", action="store_true", help="stop at a malformed message"
    )
    consume.add_argument(
        "--set-aside", action="store_true", help="skip those of the last stop"
    )
    consume.add_argument("--once", action="store_true", help="stop after catching up")

    _add_recommender_arguments(
        add_command("recommend", commands.recommend, "ratings_topic")
    )

    add_command("check-history", commands.check_history, "files")
    load_history = add_command("load-history", commands.load_history, "files", "folder")
    load_history.add_argument(
        "--strict", action="store_true", help="refuse any bad line"
    )
    add_command("load-titles", commands.load_titles, "files", "folder")
    add_command("archive", commands.archive_ratings, "data_dir", "archive")

    refresh = add_command("refresh", commands.refresh, "data_dir", "store")
    _add_store_options(refresh)
    _add_report_options(refresh)

    follow = add_command("follow", commands.follow)
    follow.add_argument("report", choices=commands.LIVE_REPORTS)
    follow.add_argument("data_dir")
    follow.add_argument(
        "folder", help="where the job keeps its progress and its tables"
    )
    follow.add_argument(
        "--once", action="store_true", help="catch up, then deliver the report"
    )
    _add_output_options(follow)

    training = add_command("train", commands.train_model, "data_dir", "model")
    training.add_argument("--rank", type=int, default=ModelSettings.rank)
    training.add_argument("--iterations", type=int, default=ModelSettings.iterations)
    training.add_argument("--penalty", type=float, default=ModelSettings.penalty)
    training.add_argument(
        "--start-from", metavar="MODEL", help="go on from a saved model"
    )

    _add_output_options(add_command("score", commands.score, "model", "pairs"))

    top_movies = add_command("top-movies", commands.top_movies, "model")
    top_movies.add_argument("--count", type=int, default=TOP_N, help="movies per user")
    top_movies.add_argument(
        "--users", help="a Parquet table of userid; default: all users"
    )
    top_movies.add_argument(
        "--unseen-in", metavar="DATA_DIR", help="leave out what is rated there"
    )
    _add_output_options(top_movies)

    export = add_command("export", commands.export, "store")
    export.add_argument("table", choices=RESULT_TABLES)
    _add_output_options(export)

    run = add_command("run", commands.run)
    run.epilog, run.formatter_class = (
        _format_job_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=commands.table_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--keep-in", metavar="FOLDER", help="keep the job's tables and models"
    )
    _add_output_options(run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    with scratch_space(spark):
        return args.action(spark, args) or 0
