"""Derive columns from ``text`` with an Arrow UDF, without sending the other columns to Python."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routetally.llm.texts import slice_texts


def with_text_columns(
    docs: DataFrame, compute_block: Callable[[pa.Array], dict], fields: dict[str, str]
) -> DataFrame:
    """Apply ``compute_block`` to blocks of texts and add the outputs in ``fields``, replacing same-named columns."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        blocks = [
            pa.record_batch(compute_block(texts[rows]), schema=arrow_schema)
            for rows in slice_texts(texts) or [slice(0)]
        ]
        return pa.concat_batches(blocks).to_struct_array()

    # Wrap the UDF in a generator so that it runs once per text, no matter how many downstream filters use its output.
    return docs.drop(*fields).select(
        "*", inline(array(arrow_udf(compute_columns, schema)("text")))
    )
