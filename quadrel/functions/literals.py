"""Nested literals, such as the parameters of a small fitted model."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Build an array or struct literal. Unlike `lit`, this accepts dicts and sends the value in a single JVM call."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
