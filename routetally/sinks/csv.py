"""Writers for CSV files with a header row."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bool_or, concat_ws

from routetally.schemas import to_camel_case
from routetally.sources.csv import DIALECT, LINE_BREAK_MARKERS
from routetally.storage import Location, ManagedFile, cached, force_evaluation
from routetally.validation import OptionError, validate_integer

SAVE_MODES = ("overwrite", "append", "ignore", "error")

# By default, Spark's CSV writer trims whitespace and truncates timestamps to milliseconds.
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(
    rows: DataFrame,
    folder: str,
    mode: str = "overwrite",
    file_count: int | None = None,
    split_by: str | None = None,
    camel_case: bool = False,
) -> None:
    """Write rows as CSV files with headers. The output round-trips losslessly through this library's readers.

    ``mode`` is the Spark save mode: overwrite, append, ignore or error. ``file_count`` repartitions
    the rows evenly into that many files; without it, each task writes its own file and there is no
    shuffle. ``split_by`` partitions the output by that column. ``camel_case`` converts the header
    names to camelCase.
    """
    if mode not in SAVE_MODES:
        raise OptionError(f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}")
    target = Location(rows.sparkSession, folder)
    if mode == "ignore" and target.exists():
        return
    if file_count is not None:
        rows = rows.repartition(validate_integer("file_count", file_count))
    concatenated_strings = concat_ws(
        "", *(name for name, data_type in rows.dtypes if data_type == "string")
    )
    line_break_metrics = (
        bool_or(concatenated_strings.contains(character)).alias(marker)
        for character, marker in LINE_BREAK_MARKERS.items()
    )
    observation = Observation()
    rows = rows.observe(observation, *line_break_metrics).toDF(
        *(to_camel_case(name) if camel_case else name for name in rows.columns)
    )
    rows.write.save(
        folder, "csv", mode, split_by, header=True, **DIALECT, **_LOSSLESS_WRITE_OPTIONS
    )
    for marker, has_line_break in observation.get.items():
        if has_line_break and not (target / marker).exists():
            ManagedFile(target, marker, "")


def write_ranking(ranking: DataFrame, folder: str, camel_case: bool = False) -> None:
    """Overwrite a top-N report with a single CSV file sorted by ``place``, omitting that column."""
    with cached(ranking):
        # Evaluate first: Spark clears the directory before writing, so a failed query would lose the old report.
        force_evaluation(ranking)
        write_csv(
            ranking.coalesce(1).sortWithinPartitions("place").drop("place"),
            folder,
            camel_case=camel_case,
        )
