"""The command line: list the jobs, run a report, or start a streaming job."""

import argparse
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postpulse import catalog
from postpulse.operators.sentiment import Lexicon
from postpulse.operators.topics import Topics
from postpulse.presets import BATCH_SECONDS, Box
from postpulse.session import build_session
from postpulse.sinks.boards import http_sender
from postpulse.sources.archive import read_archive
from postpulse.sources.feeds import source_lines, source_messages
from postpulse.sources.tables import SCHEMAS, read_table, stream_parquet
from postpulse.streaming.job import StreamJob


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    try:
        args.command(args)
    except (UsageError, FileExistsError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postpulse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the reports and jobs").set_defaults(
        command=_list_jobs
    )

    report = commands.add_parser("report", help="run a report over the stored tables")
    report.set_defaults(command=_run_report)
    report.add_argument("name", choices=catalog.reports(), metavar="NAME")
    report.add_argument("--tables", required=True, help="folder that holds the tables")
    report.add_argument(
        "--output", help="where a report that keeps tables or a model puts them"
    )
    report.add_argument(
        "--model", help="module:function that returns a sentiment model's loader"
    )
    report.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    report.add_argument("--rows", type=int, default=20, help="how many rows to show")

    stream = commands.add_parser(
        "stream", help="run a streaming job until it is stopped"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("name", choices=catalog.stream_jobs(), metavar="NAME")
    stream.add_argument(
        "--folder", required=True, help="the job's checkpoints and outputs"
    )
    stream.add_argument("--source", help="folder to follow, or HOST:PORT of a socket")
    stream.add_argument(
        "--format", default="text", help="text, parquet, socket, kafka, ..."
    )
    stream.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="option of the source",
    )
    stream.add_argument(
        "--replay", action="store_true", help="end when the input is used up"
    )
    stream.add_argument("--batch-seconds", type=float, default=BATCH_SECONDS)
    stream.add_argument(
        "--tables", help="folder with the dictionaries and the stored posts"
    )
    stream.add_argument(
        "--hashtags", nargs="+", help="hashtags to watch instead of the preset"
    )
    stream.add_argument(
        "--keywords", nargs="+", help="keywords to watch instead of the preset"
    )
    stream.add_argument(
        "--terms", nargs="+", help="terms to watch instead of both presets"
    )
    stream.add_argument(
        "--boards", nargs="+", help="boards to serve instead of all three"
    )
    stream.add_argument(
        "--dashboard", metavar="URL", help="where to POST the sentiment board"
    )
    stream.add_argument(
        "--model", help="module:function that returns a sentiment model's loader"
    )
    stream.add_argument(
        "--languages", nargs="*", help="languages instead of en; none for all"
    )
    stream.add_argument("--track", nargs="*", help="terms to subscribe to instead of #")
    stream.add_argument(
        "--box",
        nargs=4,
        type=float,
        metavar=("W", "S", "E", "N"),
        help="area to subscribe to",
    )

    restore = commands.add_parser(
        "restore", help="read a text archive back into a table"
    )
    restore.set_defaults(command=_restore_archive)
    restore.add_argument("archive", help="archive file or folder")
    restore.add_argument("table", help="new folder for the posts")
    return parser


def _list_jobs(args: argparse.Namespace) -> None:
    for title, entries in (
        ("stream", catalog.stream_jobs()),
        ("report", catalog.reports()),
    ):
        print(f"{title}:")
        for name, function in sorted(entries.items()):
            print(f"  {name:<32}{inspect.getdoc(function).splitlines()[0]}")


def _run_report(args: argparse.Namespace) -> None:
    report_fn = catalog.reports()[args.name]
    model = args.model and pkgutil.resolve_name(args.model)()
    options = _validate_options(report_fn, output=args.output, model=model)
    result = report_fn(build_session(args.name), args.tables, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=100)


def _run_stream(args: argparse.Namespace) -> None:
    start_fn = catalog.stream_jobs()[args.name]
    options = _validate_options(
        start_fn,
        hashtags=args.hashtags,
        keywords=args.keywords,
        terms=args.terms,
        boards=args.boards,
        model=args.model and pkgutil.resolve_name(args.model)(),
        languages=args.languages,
        track=args.track,
        box=args.box and Box(*args.box),
        dashboard=args.dashboard and http_sender(args.dashboard),
    )
    source_options = _source_options(args)
    job = StreamJob(
        build_session(args.name), args.folder, args.replay, args.batch_seconds
    )
    factories = _stream_input_factories(
        job, args.format, source_options
    ) | _dictionary_loaders(job.spark, args.tables)
    params = inspect.signature(start_fn).parameters
    with _stop_on_signals(job), job:
        start_fn(
            job,
            **{
                name: factory() for name, factory in factories.items() if name in params
            },
            **options,
        )


@contextmanager
def _stop_on_signals(job: StreamJob) -> Iterator[None]:
    """Shut the job down gracefully on SIGINT (Ctrl-C) or a scheduler's SIGTERM."""
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: job.request_stop())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _restore_archive(args: argparse.Namespace) -> None:
    read_archive(build_session("restore"), args.archive).write.parquet(args.table)


def _validate_options(function: Callable, **options) -> dict:
    """Return the non-None options. Raise ``UsageError`` if ``function`` does not accept one."""
    provided = {name: value for name, value in options.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(function).parameters.keys():
        raise UsageError(
            f"this job does not take --{min(unsupported).replace('_', '-')}"
        )
    return provided


def _source_options(args: argparse.Namespace) -> dict[str, str]:
    if not all("=" in option for option in args.option):
        raise UsageError("--option takes KEY=VALUE")
    options = dict(option.split("=", 1) for option in args.option)
    if args.format == "socket":
        host, _, port = (args.source or "").rpartition(":")
        if not host or not port.isdigit():
            raise UsageError("a socket needs --source HOST:PORT")
        return options | {"host": host, "port": port}
    if args.source is None and args.format in ("text", "parquet"):
        raise UsageError(f"a {args.format} feed needs --source FOLDER")
    return options | ({"path": args.source} if args.source else {})


def _stream_input_factories(
    job: StreamJob, format: str, source_options: dict[str, str]
) -> dict[str, Callable]:
    """Return a factory for each type of input stream, keyed by job parameter name."""

    def read_posts():
        if format == "parquet":
            return stream_parquet(job.spark, schema=SCHEMAS["posts"], **source_options)
        return job.posts_in(source_messages(job.spark, format, **source_options))

    return {
        "lines": lambda: source_lines(job.spark, format, **source_options),
        "messages": lambda: source_messages(job.spark, format, **source_options),
        "posts": read_posts,
    }


def _dictionary_loaders(
    spark: SparkSession, tables_dir: str | None
) -> dict[str, Callable]:
    """Return reference data loaders. Without ``tables_dir``, topics and lexicon use the presets."""

    def make_reader(name: str) -> Callable[[], DataFrame]:
        if tables_dir is None:
            raise UsageError("this job needs --tables")
        return lambda: read_table(spark, tables_dir, name)

    return {
        "topics": lambda: (
            Topics.stored(spark, tables_dir) if tables_dir else Topics.preset(spark)
        ),
        "lexicon": lambda: (
            Lexicon.stored(spark, tables_dir) if tables_dir else Lexicon.preset(spark)
        ),
        "read_watch_terms": lambda: make_reader("watch_terms"),
        "subscriptions": lambda: tables_dir
        and read_table(spark, tables_dir, "subscriptions"),
        "history": lambda: make_reader("posts")(),
    }
