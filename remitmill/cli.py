"""The command line: extract entries from files, or run a ready-made job over stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from remitmill.extractors.cache import ReplyCache
from remitmill.extractors.hosted import PROVIDERS, ChatClient, provider_from_environment
from remitmill.extractors.models import LiveModel
from remitmill.extractors.throttle import CallLimit
from remitmill.plans.catalog import all_jobs
from remitmill.plans.runs import files, stages
from remitmill.session import build_session
from remitmill.sinks.run_folder import RunFolder
from remitmill.sources.limits import USUAL_LIMITS, SizeLimits

RUNS = {
    "plain": stages.plain_run,
    "checked": stages.checked_run,
    "audited": stages.audited_run,
    "limited": stages.limited_run,
    "fallback": stages.run_with_fallback,
    "hybrid": stages.any_layout_hybrid_run,
}
PREVIEW_ROWS = 5


def _run_extraction(options: argparse.Namespace, folder: RunFolder) -> DataFrame:
    limits = SizeLimits(
        **{name: getattr(options, f"largest_{name}") for name in vars(USUAL_LIMITS)}
    )
    read_options = {
        "decoder": options.pdf_decoder,
        "limits": limits,
        "labels": options.labels,
    }
    if options.provider is None:
        return files.extract_by_rules(
            options.source, options.type, folder, **read_options
        )
    provider = PROVIDERS.get(options.provider) or provider_from_environment()
    cache_folder = RunFolder(folder.spark) if options.no_cache else folder
    cache = ReplyCache(folder.spark, cache_folder.path("reply_cache"), options.portion)
    client = ChatClient(provider, options.model)
    client = replace(
        client, call_limit=CallLimit(options.calls_in_flight, options.calls_per_minute)
    )
    model = replace(
        LiveModel.hosted(client, cache, folder), add_preamble=options.run == "fallback"
    )
    return files.extract_by_model(
        options.source, options.type, folder, model, RUNS[options.run], **read_options
    )


def _run_job(options: argparse.Namespace, folder: RunFolder) -> DataFrame:
    job = all_jobs()[options.job]
    writes_output = "output" in inspect.signature(job).parameters
    result = job(
        folder.spark,
        options.data_dir,
        **({"output": folder.root} if writes_output else {}),
    )
    return folder.save("result", result)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "-o",
        "--output",
        required=True,
        help="folder for results, stage outputs and reports",
    )
    common.add_argument(
        "-w",
        "--workers",
        type=int,
        help="run on this many local threads instead of the cluster",
    )
    common.add_argument(
        "-p",
        "--partitions",
        type=int,
        help="deal stored documents over this many tasks to parse them",
    )

    parser = argparse.ArgumentParser(prog="remitmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    extract = subparsers.add_parser(
        "extract", parents=[common], help="turn advice files into the final table"
    )
    extract.add_argument(
        "source", help="one file, or a folder that is searched at any depth"
    )
    extract.add_argument(
        "-t",
        "--type",
        choices=files.INPUT_TYPES,
        default="pdf",
        help="which files to read",
    )
    extract.add_argument(
        "--labels",
        help="folder with learned labels, for fields that the built-in ones miss",
    )
    extract.add_argument(
        "--provider",
        choices=[*PROVIDERS, "any"],
        help="ask a hosted model instead of using rules",
    )
    extract.add_argument("--model", help="the provider's model, if not its default")
    extract.add_argument(
        "--run", choices=RUNS, default="plain", help="the kind of model run"
    )
    extract.add_argument(
        "--no-cache",
        action="store_true",
        help="ask again even if the output folder holds a reply",
    )
    extract.add_argument(
        "--portion",
        type=int,
        default=10_000,
        help="store the replies after every so many calls",
    )
    extract.add_argument(
        "--calls-in-flight",
        type=int,
        default=4,
        help="the most calls at once, over all executors",
    )
    extract.add_argument(
        "--calls-per-minute",
        type=int,
        default=500,
        help="the most calls started within a minute",
    )
    for name, default in vars(USUAL_LIMITS).items():
        help_text = f"report a {name.replace('_', ' ')} of more bytes instead of reading it (default: {default})"
        extract.add_argument(
            f"--largest-{name.replace('_', '-')}",
            type=int,
            default=default,
            help=help_text,
        )
    extract.add_argument(
        "--pdf-decoder",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="read PDFs with this function from bytes to page texts",
    )
    extract.set_defaults(action=_run_extraction)

    run = subparsers.add_parser(
        "run", parents=[common], help="run a ready-made job and save its result"
    )
    run.add_argument(
        "job",
        choices=all_jobs(),
        metavar="job",
        help="a name that the jobs command lists",
    )
    run.add_argument(
        "data_dir", help="folder with the stored tables, each as <name>.parquet"
    )
    run.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("remitmill").setLevel(logging.INFO)
    result = options.action(
        options,
        RunFolder(build_session(options.workers, options.partitions), options.output),
    )
    result.show(PREVIEW_ROWS)
