"""The airport dictionary: IATA code to ISO country, used for the country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class InvalidAirportDictionary(ValueError):
    """The dictionary has a null or repeated IATA code; a lookup would be ambiguous."""


def airport_dimension(airports: DataFrame) -> DataFrame:
    """Validated (iata, country) pairs as stored, empty countries included.

    One aggregate pass checks that every code is present and unique; the job fails
    before anything is written otherwise.
    """
    check = airports.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("iata").alias("with_code"),
        F.count_distinct("iata").alias("codes"),
    ).first()
    if check["with_code"] != check["rows"]:
        raise InvalidAirportDictionary(f"{check['rows'] - check['with_code']} airports have no IATA code")
    if check["codes"] != check["with_code"]:
        raise InvalidAirportDictionary(f"{check['with_code'] - check['codes']} IATA codes repeat")
    return airports.select("iata", "country")
