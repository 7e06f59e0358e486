"""Settings of a passenger-flow deployment: the home airport and the clocks it runs on."""

from __future__ import annotations

from dataclasses import dataclass, field

ARRIVAL = "arrival"
DEPARTURE = "departure"
DIRECTIONS = (ARRIVAL, DEPARTURE)

# Names of the five keyed results and of the missing-type log.
TOTAL_PASSENGER_COUNT = "total-passenger-count"
ARRIVALS_BY_COUNTRY = "arrivals-by-country"
DEPARTURES_BY_COUNTRY = "departures-by-country"
AIRCRAFT_TYPE_COUNTS = "aircraft-type-counts"
MISSING_AIRCRAFT_TYPES = "missing-aircraft-types"
RESULT_OUTPUTS = (
    TOTAL_PASSENGER_COUNT,
    ARRIVALS_BY_COUNTRY,
    DEPARTURES_BY_COUNTRY,
    AIRCRAFT_TYPE_COUNTS,
    MISSING_AIRCRAFT_TYPES,
)


@dataclass(frozen=True)
class FlowSettings:
    """Parameters that the board scrapers and the aggregation share.

    home_iata / home_country: the airport whose boards are read and the country that
        makes a flight domestic.
    board_tz: zone of board times written without an offset.
    key_tz: zone whose calendar date is appended to the flight number in the log key.
    completed_status: board status that marks a flight as done, per direction.
    iata_aliases: airport codes looked up under another code (the board keeps its own).
    total_labels: keys of the two direction totals in the total-passenger-count result.
    window: length of the tumbling windows that deduplicate repeated sightings.
    """

    home_iata: str = "LED"
    home_country: str = "RU"
    board_tz: str = "Europe/Moscow"
    key_tz: str = "Europe/Moscow"
    completed_status: dict = field(
        default_factory=lambda: {ARRIVAL: "Arrived", DEPARTURE: "Departed"}
    )
    iata_aliases: dict = field(default_factory=lambda: {"GNJ": "KVD"})
    total_labels: dict = field(
        default_factory=lambda: {ARRIVAL: "total-arrivals", DEPARTURE: "total-departures"}
    )
    window: str = "24 hours"
    # Largest lookup table (capacities, airports, per-partition statistics) that is
    # broadcast; a larger one is joined with a shuffle instead.
    broadcast_max_rows: int = 1_000_000


DEFAULT_SETTINGS = FlowSettings()
