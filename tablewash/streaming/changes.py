"""The drive change feed as a stream.

The query checkpoint takes the place of the saved cursor: each run with
``availableNow`` appends the changes that arrived since the last run and then
commits its progress, so a crash before the commit repeats the micro-batch
into the same exactly-once file sink rather than losing it.  The batch form
with an explicit ``seq`` cursor is :func:`tablewash.operators.changes.poll`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def changes_stream(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ``seq, fileId`` of every change with a file id to ``output``."""
    rows = stream.filter(F.col("fileId").isNotNull()).select("seq", "fileId")
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(output)
    )
