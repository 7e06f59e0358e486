"""The second streaming stage: running results over the stream of finished flights.

Finished flights are joined to the capacity table as it stands when the run starts
(a stream-static broadcast join), so a flight keeps the capacity it was counted with
even after the table changes. The running state is the small summary per direction,
country and aircraft type, kept by Spark's checkpointed state store; each micro-batch
publishes absolute values per key into the keyed result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxflow import config
from paxflow.config import FlowSettings
from paxflow.operators import aggregates as agg
from paxflow.operators.capacity import capacity_join
from paxflow.plans.results import upsert_results
from paxflow.streaming.sources import started


#: Name of the metrics that the running results observe.
OBSERVED = "flow"


def enriched_stream(finished: DataFrame, capacities: DataFrame, settings: FlowSettings) -> DataFrame:
    """Finished flights (a stream) with the capacity of their type from a static table."""
    return capacity_join(finished, capacities, settings.broadcast_max_rows)


def start_running_results(
    enriched: DataFrame,
    results_path: str,
    checkpoint: str,
    settings: FlowSettings,
    include_missing: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the summary as running state and upsert the keyed results per micro-batch.

    The summary has one row per direction, country and aircraft type, so complete mode
    re-emits it whole each micro-batch at small cost, and the results written are
    absolute values: a retried micro-batch writes the same values again. ``observed_flow``
    reads what each micro-batch took in from the returned query.
    """
    summary = agg.flow_summary(enriched.observe(OBSERVED, *agg.flow_metrics()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        results = agg.keyed_results(batch, settings)
        if not include_missing:
            results = results.filter(F.col("output") != config.MISSING_AIRCRAFT_TYPES)
        upsert_results(results, results_path)

    return started(summary.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, every)


def observed_flow(query: StreamingQuery) -> list[tuple[str, int, int, int]]:
    """(direction, flights, flights of missing capacity, passengers) that a running or ended
    query took in, over the micro-batches whose progress Spark still holds (the last 100)."""
    progress = [p.observedMetrics[OBSERVED].asDict() for p in query.recentProgress if OBSERVED in p.observedMetrics]
    return agg.metrics_by_direction(*progress)


def start_missing_type_log(
    enriched: DataFrame, log_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append one record per finished flight of unknown capacity, keyed by its type.

    The file sink and the checkpoint together write each record exactly once.
    """
    records = enriched.filter(F.col("capacity").isNull()).select(
        F.col("aircraft_type").alias("key"), "aircraft_type", "direction", "flight_key", "window_start"
    )
    return started(records.writeStream.format("parquet").option("path", log_path), checkpoint, every)


def start_missing_types(
    enriched: DataFrame, output_path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Emit each aircraft type the first time a flight of it has no capacity.

    Streaming deduplication keeps the types already emitted in the state store, so
    a type is emitted once, also across restarts. The state is one row per type.
    """
    types = enriched.filter(F.col("capacity").isNull()).select("aircraft_type").dropDuplicates(["aircraft_type"])
    return started(types.writeStream.format("parquet").option("path", output_path), checkpoint, every)
