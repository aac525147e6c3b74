"""Run any job from the command line. Without a job name, the jobs are listed."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from raresift.plans import (
    annotation,
    calls,
    case_control,
    counts,
    curation,
    descent,
    documents,
    genotypes,
    learning,
    reads,
    results,
    scores,
)
from raresift.session import build_session
from raresift.sources.filesystem import Folder
from raresift.sources.outputs import Outputs
from raresift.sources.store import StoredTable
from raresift.sources.study import Study, StudyFiles
from raresift.streaming import jobs as streaming

_MODULES = (
    reads,
    calls,
    genotypes,
    counts,
    scores,
    annotation,
    documents,
    case_control,
    results,
    curation,
    descent,
    learning,
    streaming,
)

# A job is a public function of one of these modules that takes a session and a source.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

_INPUT_NAMES = [field.name for field in fields(StudyFiles) if field.name != "tables"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its output or show its first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    out_param = inspect.signature(job).parameters.get("out_dir")
    if out_param and out_param.default is out_param.empty and not args.out:
        parser.error(f"{args.job} needs --out")
    try:
        source = StudyFiles(tables=args.tables, **_parse_inputs(args.input))
        options = _parse_job_options(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.master)
    if args.out and out_param:
        result = job(spark, source, args.out, **options)
    else:
        result = job(spark, source, **options)
        if args.out:
            Outputs(Study(spark, source), args.out).export(result, args.job)
    if args.show or not args.out:
        result.show(truncate=False)
    if args.out:
        _list_outputs(spark, args.out)


def _list_outputs(spark: SparkSession, out_dir: str) -> None:
    for name in Folder(spark, out_dir).find("*"):
        table = StoredTable(spark, f"{out_dir}/{name}")
        print(table.path)
        for run in table.unused_runs():
            print(f"  no longer used: {run}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="raresift", description=__doc__)
    kv_kwargs = {"action": "append", "default": [], "type": _name_and_value}
    parser.add_argument(
        "job", nargs="?", choices=JOBS, metavar="JOB", help="the job to run"
    )
    parser.add_argument("--tables", metavar="FOLDER", help="a folder of Parquet tables")
    parser.add_argument(
        "--input",
        metavar="NAME=PATH",
        help=f"text input: {', '.join(_INPUT_NAMES)}",
        **kv_kwargs,
    )
    parser.add_argument(
        "--out", metavar="FOLDER", help="where the job writes its files"
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="an option or threshold, such as force=true, chromosomes=21,22 or pli=0.9",
        **kv_kwargs,
    )
    parser.add_argument(
        "--show", action="store_true", help="show the first rows, even with --out"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    return parser


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_inputs(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    paths: dict[str, list[str]] = {}
    for name, path in pairs:
        if name not in _INPUT_NAMES:
            raise ValueError(f"there is no input named {name}")
        paths.setdefault(name, []).append(path)
    return paths


def _parse_job_options(
    job: Callable[..., DataFrame], pairs: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Build the job's kwargs. A name may also be a field of a dataclass option, e.g. settings."""
    parameters = inspect.signature(job).parameters
    options = {n: p.default for n, p in parameters.items() if p.kind is p.KEYWORD_ONLY}
    nested_fields = {
        field.name: (name, field.type)
        for name, value in options.items()
        if is_dataclass(value)
        for field in fields(value)
    }
    for name, text in pairs:
        if name in nested_fields:
            parent, field_type = nested_fields[name]
            options[parent] = replace(
                options[parent], **{name: _parse_value(text, field_type)}
            )
        elif name in options and not is_dataclass(options[name]):
            options[name] = _parse_value(text, parameters[name].annotation)
        else:
            known = [n for n in options if not is_dataclass(options[n])] + list(
                nested_fields
            )
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(known)}"
            )
    return options


def _parse_value(text: str, target_type: object) -> object:
    if target_type is bool:
        if text not in ("true", "false"):
            raise ValueError(f"expected true or false, not {text!r}")
        return text == "true"
    if target_type in (int, float):
        return target_type(text)
    if target_type in (tuple[str, ...], Sequence[str] | None):
        return tuple(item for item in text.split(",") if item)
    return text
