"""Progress logging and dropped-row detection for streaming queries."""

import logging

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

log = logging.getLogger(__name__)


class MessagesOutOfOrderError(RuntimeError):
    """Raised when messages that should have been counted arrive after their windows have closed."""


class GuardedQuery(StreamingQuery):
    """A query wrapper that raises when awaited if Spark has silently dropped rows behind the watermark."""

    def __init__(self, query: StreamingQuery) -> None:
        super().__init__(query._jsq)
        self._checked_at = None

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        if timeout is None:
            while not self.awaitTermination(1):
                pass
            return None
        terminated = super().awaitTermination(timeout)
        self._fail_on_dropped_rows()
        return terminated

    def processAllAvailable(self) -> None:
        super().processAllAvailable()
        self._fail_on_dropped_rows()

    def _fail_on_dropped_rows(self) -> None:
        last_progress = self.lastProgress
        if last_progress is None or last_progress.timestamp == self._checked_at:
            return
        for progress in self.recentProgress:
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                self.stop()
                raise MessagesOutOfOrderError(
                    f"batch {progress.batchId} got messages for closed windows, which the output therefore lacks; "
                    "raise disorder_seconds and run the job over the topic again, with a new checkpoint and tables"
                )
        self._checked_at = last_progress.timestamp


class ProgressLogger(StreamingQueryListener):
    """Logs a line per micro-batch."""

    def onQueryStarted(self, event) -> None:
        log.info("query %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        log.info(
            "query %s, batch %d: %d rows read",
            progress.id,
            progress.batchId,
            progress.numInputRows,
        )

    def onQueryTerminated(self, event) -> None:
        log.info("query %s ended", event.id)
