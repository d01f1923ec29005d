"""Score a topic's messages with the current champion as they arrive.

The model is looked up anew for every micro-batch, so a promotion takes effect with the
next one, without a restart. A micro-batch's predictions go to a folder of its own: if it
is replayed after a failure, they take the place of the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedlearn.functions.codec import decode_frame
from feedlearn.functions.records import LABEL, PRODUCE_TS, widen
from feedlearn.operators.scoring import Model, classify
from feedlearn.streaming.rolling import start_batches, write_batch

PREDICTIONS = "partition int, offset bigint, label int, produce_timestamp double, model_version int, prediction int"


def start_classifying(
    messages: DataFrame,
    champion: Callable[[], Model],
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start scoring a streaming message DataFrame; ``champion`` finds the model of the moment.

    An error of ``champion``, such as a model without weights, ends the query.
    """
    kept = ["partition", "offset"]

    def score(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frame(batch, "value", kept).select(*kept, LABEL, PRODUCE_TS, *widen("features"))
        write_batch(classify(decoded, champion(), PREDICTIONS), batch_id, table_path)

    return start_batches(messages, score, checkpoint_path, "append", available_now, processing_time)
