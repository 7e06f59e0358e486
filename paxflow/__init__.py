"""paxflow: estimate international air passenger flows from airport flight boards on Spark.

Board snapshots become keyed flight records; records are windowed by publish day,
late records are dropped, the last record per flight key and day wins, and each
finished flight is enriched with its country and its aircraft type's average capacity.
The results are passenger totals per direction and country, flight counts per aircraft
type and the list of aircraft types whose capacity is still unknown.

The same DataFrame operators serve batch jobs (``paxflow.plans``) and Structured
Streaming jobs (``paxflow.streaming``).
"""

from paxflow.config import FlowSettings

__all__ = ["FlowSettings"]
