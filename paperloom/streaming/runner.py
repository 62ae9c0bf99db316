"""Run streaming queries that write to warehouse tables with exactly-once semantics."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paperloom.session import session_settings
from paperloom.sources.scratch import materialize, scratch_scope
from paperloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an ``interval``, such as ``"60 minutes"``, the query runs indefinitely on a processing-time
    trigger. Otherwise it processes the available files and stops. ``files_per_batch`` limits
    the size of a micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Flow:
    """A streaming query that calls ``store(batch_df, label)`` for each micro-batch of ``rows``.

    On restart, Spark replays the uncommitted batch with the same rows and label. Passing the label
    to table writes makes them idempotent. The SQL ``settings`` apply to this query only.
    """

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, str], object]
    output_mode: str = "append"
    settings: dict[str, str] = field(default_factory=dict)

    def start(self, warehouse: Warehouse, config: Pace) -> StreamingQuery:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch to avoid recomputation. This also commits its streaming state.
            with scratch_scope(warehouse.spark):
                self.store(
                    materialize(batch_df, warehouse.spark), f"{self.name}-{batch_id}"
                )

        trigger = (
            {"processingTime": config.interval}
            if config.interval
            else {"availableNow": True}
        )
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", warehouse.checkpoint_path(self.name))
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        # A streaming query captures the session configuration when it starts.
        with session_settings(self.rows.sparkSession, self.settings):
            return writer.start()


def run_flows(warehouse: Warehouse, config: Pace, *flows: Flow) -> None:
    """Run dependent flows, which must be listed upstream first.

    Without a trigger interval they run to completion sequentially. With one they run concurrently,
    and a failure in any flow stops the others.
    """
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(flow.start(warehouse, config))
            stack.callback(queries[-1].stop)
            if not config.interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
