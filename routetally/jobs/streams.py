"""Shared entry point that builds and runs a streaming job from paths and flat options."""

from dataclasses import fields
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from routetally.options import INTERVAL_SECONDS, SlidingOptions
from routetally.schemas import ROUTE_SCHEMA
from routetally.sources.csv import read_csv
from routetally.storage import Location
from routetally.streaming.job import StreamJob
from routetally.validation import OptionError

_READ_OPTIONS = ("files_per_batch", "batch_bytes", "parquet", "camel_case")


def follow(
    job_class: type[StreamJob],
    spark: SparkSession,
    source: str,
    target: str,
    interval: int = INTERVAL_SECONDS,
    drain: bool = False,
    **options,
) -> DataFrame:
    """Run a streaming job on the ``source`` directory until stopped or, with ``drain``, until no files are pending.

    ``options`` are passed to :meth:`StreamJob.read` and the job's constructor. Pass ``SlidingOptions`` fields
    individually and tables as paths. Unknown options raise ``OptionError``. Returns the job's result.
    """
    if Location(spark, source).holds(Location(spark, target)):
        raise OptionError(
            f"the source {source} holds the target {target}, so the job would read its own output"
        )
    read_options = {
        name: options.pop(name) for name in _READ_OPTIONS if name in options
    }
    job = job_class(spark, target, **_build_job_arguments(spark, job_class, options))
    input_stream = job.read(source, **read_options)
    if drain:
        return job.drain(input_stream)
    job.start(input_stream, interval).awaitTermination()
    return job.result()


def _build_job_arguments(
    spark: SparkSession, job_class: type[StreamJob], options: dict
) -> dict:
    kwargs = dict(options)
    accepted_params = signature(job_class).parameters
    if "options" in accepted_params:
        sliding_fields = [
            field.name for field in fields(SlidingOptions) if field.name in options
        ]
        kwargs["options"] = SlidingOptions(
            **{name: kwargs.pop(name) for name in sliding_fields}
        )
    if unknown_options := kwargs.keys() - accepted_params.keys():
        raise OptionError(
            f"{job_class.__name__} has no option {', '.join(sorted(unknown_options))}"
        )
    if "routes" in options:
        kwargs["routes"] = read_csv(spark, options["routes"], ROUTE_SCHEMA)
    if "airports" in options:
        kwargs["airports"] = spark.read.parquet(options["airports"])
    return kwargs
