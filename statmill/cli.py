"""Command-line interface with one subcommand per job, exposing job parameters as arguments."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any, get_args

from statmill.errors import StatmillError
from statmill.jobs import JOBS, Job
from statmill.notices import log
from statmill.session import build_session
from statmill.sources.fetching import OnError
from statmill.sources.transports import HttpTransport


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print or save its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    master = options.pop("master")
    conf = options.pop("conf")
    save_path = options.pop("save")
    file_format = options.pop("format")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(master, dict(conf)), **options)
    except StatmillError as error:
        log.error("%s", error)
        return 1
    if save_path:
        result_df.write.format(file_format).option("header", True).save(save_path)
    else:
        result_df.show(n_rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    session = common_parser.add_argument_group("session")
    session.add_argument("--master", help="where Spark runs, such as local[*]")
    session.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a setting",
    )
    output = common_parser.add_argument_group("result")
    output.add_argument(
        "--save", metavar="FOLDER", help="write all rows to this new folder"
    )
    output.add_argument("--format", default="parquet", help="file format for --save")
    output.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="statmill", description="Run a statmill job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=job_doc.partition("\n")[0],
            description=job_doc,
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add arguments for job parameters that can be parsed from text. Others are Python-only."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "transport":
            parser.add_argument(
                "--live",
                dest="transport",
                nargs="?",
                const=HttpTransport(),
                type=_create_rate_limited_transport,
                default=argparse.SUPPRESS,
                metavar="REQUESTS_PER_SECOND",
                help="download from the servers themselves, at most this fast from each",
            )
        arg_options = _argparse_options(parameter.annotation)
        if arg_options is None:
            continue
        is_required = parameter.default is parameter.empty
        if is_required and parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **arg_options)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default!r}",
                **arg_options,
            )


def _argparse_options(annotation: Any) -> dict[str, Any] | None:
    if annotation is bool:
        return {"action": "store_true"}
    if annotation == OnError:
        return {"choices": get_args(OnError)}
    if annotation == Sequence[str]:
        return {"nargs": "+"}
    matching_types = [
        type_ for type_ in (str, int, float) if annotation in (type_, type_ | None)
    ]
    return {"type": matching_types[0]} if matching_types else None


def _create_rate_limited_transport(rate: str) -> HttpTransport:
    return HttpTransport(requests_per_second=float(rate))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
