"""Checks of JSON texts, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_value(body: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    Spark's JSON functions stop at the end of the value they read, whatever follows it. So the
    body must also be all there is in an object and in an array around it: text after the body
    could end one of them early, but not both.
    """
    in_object = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))) == F.array(F.lit("body"))
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return in_object & in_array
