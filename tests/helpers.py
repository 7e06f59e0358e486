"""Small builders and comparisons shared by the tests."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from paxflow.schemas import FLIGHT_RECORD_COLUMNS

UTC = dt.timezone.utc
RECORD_DDL = (
    "direction string, source_partition int, seq bigint, flight_key string, number string, "
    "aircraft_type string, country string, remote_iata string, home_iata string, "
    "flight_ts timestamp, record_ts timestamp"
)


def ts(text):
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def records(spark, rows):
    """Canonical flight records from dicts; unspecified fields get defaults."""
    full = []
    for i, r in enumerate(rows):
        full.append(
            (
                r.get("direction", "arrival"),
                r.get("source_partition", 0),
                r.get("seq", i),
                r.get("flight_key", r.get("number", "TK 1")),
                r.get("number", "TK 1"),
                r.get("aircraft_type", "B738"),
                r.get("country", "TR"),
                r.get("remote_iata", "IST"),
                r.get("home_iata", "LED"),
                r.get("flight_ts"),
                r["record_ts"],
            )
        )
    return spark.createDataFrame(full, RECORD_DDL).select(*FLIGHT_RECORD_COLUMNS)


def capacities(spark, pairs):
    return spark.createDataFrame(list(pairs.items()), "aircraft_type string, capacity int")


def as_set(df, *cols):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def normalised(pdf):
    """Rows of a pandas frame as a sorted list of tuples with comparable values."""

    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
            return None
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        if isinstance(v, dt.datetime):
            if v.tzinfo is not None:
                v = v.astimezone(UTC).replace(tzinfo=None)
            return v.isoformat()
        if isinstance(v, dt.date):
            return v.isoformat() + "T00:00:00"
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if hasattr(v, "item"):
            return cell(v.item())
        return v

    rows = [tuple(cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return normalised(df.toPandas())


def first_value(df, col):
    return df.select(F.col(col)).first()[0]
