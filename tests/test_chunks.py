import tracemalloc

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from tallyhouse.sources.chunks import deliver_chunks
from tests.support.tables import collect_values

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def filler(spark, num_chunks: int):
    """Build a single-partition DataFrame of 100 kB chunks with ten items each."""
    item_expr = "to_json(struct(repeat('x', 10000) AS filler)) AS item"
    return spark.range(10 * num_chunks, numPartitions=1).selectExpr(
        "'a' AS feed", "id div 10 AS no", "id AS place", item_expr
    )


def test_peak_memory_per_task_is_bounded(spark):
    class MemoryTrackingReceiver:
        """Receiver that accepts chunks while the task's peak Python memory usage is below 10 MB."""

        def __init__(self, num_chunks):
            self.left = num_chunks

        def __setstate__(self, state):
            # Runs when the task deserializes the receiver, before any chunk arrives.
            self.left = state["left"]
            # PyArrow imports pandas when it builds its first array. Keep that import out of the measurement.
            pa.array([True])
            tracemalloc.start()

        def __call__(self, name, payload):
            _, peak_bytes = tracemalloc.get_traced_memory()
            self.left -= 1
            if not self.left:
                tracemalloc.stop()
            return 100_000 < len(payload) < peak_bytes < 10_000_000

    receipts_df = deliver_chunks(
        filler(spark, 300), ["feed", "no"], MemoryTrackingReceiver(300)
    )
    assert sorted(collect_values(receipts_df, "no", "accepted_rows")) == [
        (chunk_no, 10) for chunk_no in range(300)
    ]


@pytest.mark.parametrize("own_limit", [None, "32m"])
def test_session_batch_limit_is_preserved_even_if_receiver_fails(spark, own_limit):
    def failing_receiver(name, payload):
        raise ConnectionError("lost on purpose")

    session = spark.newSession()
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES_CONF, own_limit)
    deliver_chunks(filler(session, 1), ["feed", "no"], lambda name, payload: True)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF, None) == own_limit
    with pytest.raises((PythonException, Py4JJavaError), match="lost on purpose"):
        deliver_chunks(filler(session, 1), ["feed", "no"], failing_receiver)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF, None) == own_limit
