"""Embed small lookup tables in a query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Return a list or dict as a single literal. Unlike ``lit``, this does not build one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
