"""Sinks used inside ``foreachBatch``: console, topic or folder, and results."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editstream.sources.publish import as_messages


@dataclass
class ConsoleSink:
    """Prints each line on the executor that holds it, as a stream's print does.

    ``log`` (optional) keeps a copy of what was printed, per batch, so a run
    can be audited afterwards.
    """

    enabled: bool = True
    log: str | None = None

    def write(self, lines: DataFrame, batch_id: int, line_col: str = "line") -> None:
        if self.enabled:
            # Defined here so that it travels by value to the executors.
            def print_lines(batches):
                for batch in batches:
                    if batch.num_rows:
                        print("\n".join(map(str, batch.column(0).to_pylist())), flush=True)
                yield from ()

            lines.select(line_col).mapInArrow(print_lines, "line string").write.format("noop").mode("overwrite").save()
        if self.log:
            lines.write.mode("overwrite").parquet(f"{self.log.rstrip('/')}/batch_id={batch_id}")


@dataclass
class TopicSink:
    """Publishes lines as UTF-8 message values without a key.

    ``fmt="kafka"`` sends them to the topic ``target`` (at least once: a
    replayed batch sends again). Otherwise each batch overwrites its own
    folder below ``target``, so a replayed batch replaces its output.
    """

    target: str
    fmt: str = "parquet"
    kafka_options: dict[str, str] = field(default_factory=dict)

    def write(self, lines: DataFrame, batch_id: int, line_col: str = "line") -> None:
        messages = as_messages(lines, line_col)
        if self.fmt == "kafka":
            messages.write.format("kafka").options(**self.kafka_options).option("topic", self.target).save()
        else:
            messages.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").format(self.fmt).save(
                f"{self.target.rstrip('/')}/batch_id={batch_id}"
            )
