"""The ``job`` command."""

from __future__ import annotations

import inspect

from pyspark.sql import SparkSession

from lakemirror.commands.arguments import Arguments, BadArguments
from lakemirror.plans.registry import Job, discover_jobs


def job(spark: SparkSession, argument: str | None) -> dict:
    """Run a built-in job on a CDC capture and write the result to a new directory."""
    args = Arguments.parse(argument)
    name, capture_path, target_path = map(
        args.required, ("name", "capturePath", "targetPath")
    )
    if (job_fn := discover_jobs().get(name)) is None:
        raise BadArguments(f"there is no job {name}")
    result_df = job_fn(
        spark,
        capture_path,
        **_parse_job_parameters(job_fn, Arguments(args.text_map("parameters"))),
    )
    result_df.write.format(args.text("targetFormat", "parquet")).save(target_path)
    return {"columns": result_df.columns}


def format_job_help() -> str:
    """Return help text listing each job with its parameters and a one-line summary."""
    lines = ["jobs:"]
    for name, job_fn in discover_jobs().items():
        parameters = " ".join(
            f"{key}={value}" for key, value in _get_parameter_defaults(job_fn).items()
        )
        lines += [
            f"  {name} {parameters}".rstrip(),
            f"      {job_fn.__doc__.splitlines()[0]}",
        ]
    return "\n".join(lines)


def _get_parameter_defaults(job_fn: Job) -> dict:
    parameters = inspect.signature(job_fn).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _parse_job_parameters(job_fn: Job, args: Arguments) -> dict:
    defaults = _get_parameter_defaults(job_fn)
    if unknown_names := sorted(set(args.members) - set(defaults)):
        raise BadArguments(f"{job_fn.__name__} has no parameter {unknown_names[0]}")
    return {
        name: args.count(name) if isinstance(defaults[name], int) else args.text(name)
        for name in args.members
    }
