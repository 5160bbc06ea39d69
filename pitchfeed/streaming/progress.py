"""Track per-batch throughput and state size for streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

BatchCallback = Callable[[StreamingQueryProgress], None]


class BatchProgressTracker:
    """Returns each batch's progress report once. Spark itself retains only the latest 100."""

    def __init__(self, queries: Sequence[StreamingQuery]) -> None:
        self._next_batch = dict.fromkeys(queries, 0)

    def take_new(self) -> list[StreamingQueryProgress]:
        new_reports = []
        for query, next_batch_id in self._next_batch.items():
            last_progress = query.lastProgress
            if (
                last_progress
                and _count_completed_batches(last_progress) > next_batch_id
            ):
                reports = query.recentProgress
                new_reports += [
                    progress
                    for progress in reports
                    if progress.batchId >= next_batch_id
                    and _is_batch_executed(progress)
                ]
                self._next_batch[query] = _count_completed_batches(reports[-1])
        return new_reports


def describe(progress: StreamingQueryProgress) -> str:
    """Format batch progress as a log line. Unbounded state growth indicates that a job needs a ``max_disorder``."""
    state_rows = sum(state.numRowsTotal for state in progress.stateOperators)
    return (
        f"{progress.name} batch {progress.batchId}: {progress.numInputRows} rows in "
        f"{progress.batchDuration / 1000:.1f} s ({progress.processedRowsPerSecond:.0f} a second), "
        f"{state_rows} rows of state"
    )


def _is_batch_executed(progress: StreamingQueryProgress) -> bool:
    """Return whether the batch ran. Idle queries also report progress, using the ID of the next batch."""
    return "addBatch" in progress.durationMs


def _count_completed_batches(progress: StreamingQueryProgress) -> int:
    return progress.batchId + 1 if _is_batch_executed(progress) else progress.batchId
