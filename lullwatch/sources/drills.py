"""Fault injection for topics, used to test a monitor's failure recovery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true

from lullwatch.sources.topics import Topic, is_tick


class FaultInjectingTopic(Topic):
    """A topic wrapper that injects read and write failures.

    The first ``failing_streams`` streams fail on their first non-tick record. The first ``crashing_writes`` non-empty
    batches are published and then raise, simulating a writer crash before acknowledgement.
    """

    def __init__(
        self, topic: Topic, failing_streams: int = 0, crashing_writes: int = 0
    ):
        self._topic = topic
        self._failing_streams = failing_streams
        self._crashing_writes = crashing_writes

    def __str__(self) -> str:
        return str(self._topic)

    def read(self) -> DataFrame:
        return self._topic.read()

    def stream(self) -> DataFrame:
        if not self._failing_streams:
            return self._topic.stream()
        self._failing_streams -= 1
        return self._topic.stream().filter(
            assert_true(is_tick(), "staged read error").isNull()
        )

    def _write(self, records: DataFrame, batch_name: str) -> None:
        self._topic.publish(records, batch_name)
        if self._crashing_writes and not records.isEmpty():
            self._crashing_writes -= 1
            raise OSError("staged crash after publishing")
