"""Command-line interface: ``python -m claimsieve <job> --data <folder> --out <folder>``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence

from claimsieve.jobs import JOBS
from claimsieve.session import create_session
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources.storage import write_table

log = logging.getLogger("claimsieve")

PREVIEW_ROWS = 20
# Maps each optional input flag to the job parameter that receives it.
INPUTS = {"csv": "csv_path", "json": "json_path", "model": "model_path"}
# Shortcut flags for the ledger analysis settings: flag -> (settings group, name, type).
SHORTCUT_OPTIONS = {
    "--early-failure-days": ("ledger", "early_failure_days", int),
    "--top-k": ("ledger", "top_k", int),
    "--high-risk": ("risk", "high", float),
    "--min-group-claims": ("ledger", "min_group_claims", int),
    "--as-of": ("ledger", "as_of", str),
}


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="claimsieve",
        description="Run one fraud analytics job and show the first rows of its result.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data", help="folder of the input tables, or catalog:<database>"
    )
    parser.add_argument("--out", help="folder for everything that the job writes")
    parser.add_argument(
        "--save-result",
        action="store_true",
        help="write the result to <out>/results/<job>; always done for jobs that write nothing themselves",
    )
    parser.add_argument(
        "--csv", help="CSV exports to read in place of the table of labelled claims"
    )
    parser.add_argument("--json", help="JSON files of claims to score")
    parser.add_argument("--model", help="folder of the saved model to score with")
    parser.add_argument(
        "--config", help="TOML file with [paths], [spark] options and any settings"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one setting, as a line of TOML",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    for flag, (group, name, value_type) in SHORTCUT_OPTIONS.items():
        parser.add_argument(
            flag,
            dest=name,
            type=value_type,
            help=f"short for the setting {group}.{name}",
        )
    return parser


def _build_settings(args: argparse.Namespace, config: dict) -> Settings:
    settings = DEFAULTS.updated(config)
    for override in args.set:
        settings = settings.updated(tomllib.loads(override))
    for group, name, _ in SHORTCUT_OPTIONS.values():
        if (value := getattr(args, name)) is not None:
            settings = settings.updated({group: {name: value}})
    return settings


def _read_config(path: str | None) -> dict:
    if not path:
        return {}
    with open(path, "rb") as file:
        return tomllib.load(file)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit status. Flags override the configuration file."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        config = _read_config(args.config)
        paths = config.pop("paths", {})
        spark_options = config.pop("spark", {})
        settings = _build_settings(args, config)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    data_dir, out_dir = (
        getattr(args, name) or paths.get(name) for name in ("data", "out")
    )
    for flag, param in INPUTS.items():
        if getattr(args, flag) and param not in job_params:
            parser.error(f"{args.job} has no use for --{flag}")
    inputs = {
        name: getattr(args, flag) or paths.get(flag)
        for flag, name in INPUTS.items()
        if name in job_params
    }
    if not (data_dir or inputs.get("csv_path") or inputs.get("json_path")):
        parser.error("name the folder of the input tables with --data or under [paths]")
    if args.save_result and not out_dir:
        parser.error("--save-result needs an output folder")
    options = {"out_dir": out_dir, "settings": settings} | inputs

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = create_session(f"claimsieve {args.job}", args.master, spark_options)
        result_df = job(
            spark,
            data_dir or "",
            **{name: options[name] for name in options if name in job_params},
        )
        if out_dir and (args.save_result or "out_dir" not in job_params):
            result_df = write_table(result_df, f"{out_dir}/results/{args.job}")
        result_df.show(PREVIEW_ROWS, truncate=40)
    except Exception:
        log.exception("%s failed.", args.job)
        return 1
    return 0
