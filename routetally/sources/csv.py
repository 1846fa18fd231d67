"""CSV readers that use an explicit schema. Types are never inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from routetally.functions.text import trim_to_null
from routetally.schemas import to_camel_case
from routetally.sources.tables import file_stream_options
from routetally.storage import Location

# Quotes are escaped by doubling, so the backslash in \N is read as a literal character.
DIALECT = {"escape": '"', "timeZone": "UTC"}

# By default, lines end in LF or CRLF and files are splittable. These empty marker files flag a directory whose values
# contain line breaks. With CR in values, only LF ends a line. With LF in values, each file is read by a single task.
LINE_BREAK_MARKERS = {"\r": "_VALUES_HOLD_CR", "\n": "_VALUES_HOLD_LF"}
_LINE_BREAK_READ_OPTIONS = {
    "\r": {"lineSep": "\n"},
    "\n": {"lineSep": "\n", "multiLine": True},
}

# Use a pair of Unicode noncharacters as the null sentinel so quoted empty values remain empty strings.
VERBATIM_OPTIONS = {"nullValue": "\uffff\ufffe"}

# Validate each file's full header against the schema, even when a query selects only a few columns.
_HEADER_READ_OPTIONS = {
    **DIALECT,
    "header": True,
    "enforceSchema": False,
    "columnPruning": False,
    "pathGlobFilter": "*.csv",
}


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    camel_case: bool = False,
    **options
) -> DataFrame:
    """Read a directory's ``*.csv`` files. The read fails if a header does not match the schema.

    With ``camel_case``, the schema field ``source_airport_id`` is expected as ``sourceAirportId`` in headers.
    """
    options = (
        _HEADER_READ_OPTIONS
        | detect_line_options(spark, folder, nested="recursiveFileLookup" in options)
        | options
    )
    return (
        spark.read.schema(_to_header_schema(schema, camel_case))
        .options(**options)
        .csv(folder)
        .toDF(*schema.names)
    )


def read_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's ``*.csv`` files as string columns named by the header, which must match across files."""
    return spark.read.options(
        **_HEADER_READ_OPTIONS, **detect_line_options(spark, folder)
    ).csv(folder)


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    camel_case: bool = False,
    **options
) -> DataFrame:
    """Stream ``*.csv`` files from a directory and its subdirectories, validating headers as in :func:`read_csv`."""
    options = (
        _HEADER_READ_OPTIONS
        | file_stream_options()
        | detect_line_options(spark, folder, nested=True)
        | options
    )
    reader = spark.readStream.schema(_to_header_schema(schema, camel_case)).options(
        **options
    )
    return reader.csv(folder).toDF(*schema.names)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read headerless CSV from any path or URI that Spark supports, mapping string fields by position.

    Blank lines are skipped and values are trimmed. Empty and missing fields are null; extra fields are
    dropped. Lines end in LF or CRLF.
    """
    trim_options = {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}
    df = (
        spark.read.schema(schema)
        .options(**DIALECT, lineSep="\n", **trim_options)
        .csv(path)
    )
    # The CSV reader only trims whitespace outside quotes.
    return df.select(*(trim_to_null(col(name)).alias(name) for name in schema.names))


def detect_line_options(spark: SparkSession, folder: str, nested: bool = False) -> dict:
    """Return the read options for a directory's line break markers. With ``nested``, search up to two levels down."""
    root = Location(spark, folder)
    prefixes = ("", "*/", "*/*/") if nested else ("",)
    line_breaks = (
        char
        for char, marker in LINE_BREAK_MARKERS.items()
        if any(root.has(prefix + marker) for prefix in prefixes)
    )
    return {
        option: value
        for char in line_breaks
        for option, value in _LINE_BREAK_READ_OPTIONS[char].items()
    }


def _to_header_schema(schema: StructType, camel_case: bool) -> StructType:
    if not camel_case:
        return schema
    return StructType(
        [StructField(to_camel_case(field.name), field.dataType) for field in schema]
    )
