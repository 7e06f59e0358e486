"""Explicit schemas of every input table and of the canonical flight record.

Nothing in paxflow infers a schema: sources are read with these types so that a
changed upstream file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

ARRIVAL_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("flight_key", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("aircraftType", T.StringType()),
        T.StructField("departureIata", T.StringType()),
        T.StructField("departureCountry", T.StringType()),
        T.StructField("arrivalIata", T.StringType()),
        T.StructField("arrivalTime", T.IntegerType()),
    ]
)

DEPARTURE_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("flight_key", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("aircraftType", T.StringType()),
        T.StructField("arrivalIata", T.StringType()),
        T.StructField("arrivalCountry", T.StringType()),
        T.StructField("departureIata", T.StringType()),
        T.StructField("departureTime", T.IntegerType()),
    ]
)

CAPACITY_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("aircraft_type", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

CAPACITY_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

AIRPORTS = T.StructType(
    [
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tz", T.StringType()),
    ]
)

BOARD_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("direction", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Fields of one board entry that the pipeline reads, per board. Board JSON carries more
# fields (scheduled time, airline, terminal, remark); they are ignored on parse.
ARRIVAL_ENTRY_FIELDS = {
    "number": "OA_FLIGHT_NUMBER",
    "aircraft_type": "OA_RACT_ICAO_CODE",
    "time_text": "OA_ATA",
    "schedule_text": "OA_STA",
    "remote_iata": "OA_RAP_CODE_ORIGIN",
    "status": "OA_STATUS_EN",
}
DEPARTURE_ENTRY_FIELDS = {
    "number": "OD_FLIGHT_NUMBER",
    "aircraft_type": "OD_RACT_ICAO_CODE",
    "time_text": "OD_BOARDING_END_ACTUAL",
    "schedule_text": "OD_STD",
    "remote_iata": "OD_RAP_CODE_DESTINATION",
    "status": "OD_STATUS_EN",
}

BOARD_ENTRY = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in list(ARRIVAL_ENTRY_FIELDS.values()) + list(DEPARTURE_ENTRY_FIELDS.values())
    ]
)

# One flight record of either direction, as every operator after decoding sees it.
FLIGHT_RECORD_COLUMNS = [
    "direction",
    "source_partition",
    "seq",
    "flight_key",
    "number",
    "aircraft_type",
    "country",
    "remote_iata",
    "home_iata",
    "flight_ts",
    "record_ts",
]

# Columns of a finished flight: the last record of one flight key in one closed window.
FINISHED_FLIGHT_COLUMNS = [
    "direction",
    "flight_key",
    "window_start",
    "seq",
    "number",
    "aircraft_type",
    "country",
    "remote_iata",
    "flight_ts",
    "record_ts",
]

RESULT_ROW = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)
