"""Source adapter that lets passage jobs read directly from the raw feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gantryflow.plans.feed.decode import check_messages, valid_messages
from gantryflow.sources.streams import Source


@dataclass(frozen=True)
class DecodedSource:
    """A feed's valid messages, decoded as passages. Run the quarantine job alongside it to retain invalid ones."""

    feed: Source

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the passages as a streaming DataFrame."""
        return _decode_passages(self.feed.stream(spark))

    def stored(self, spark: SparkSession) -> DataFrame:
        """Return the currently available passages as a batch DataFrame."""
        return _decode_passages(self.feed.stored(spark))


def _decode_passages(feed: DataFrame) -> DataFrame:
    return valid_messages(check_messages(feed)).withColumnsRenamed(
        {"msg_id": "passage_id", "time": "time_s"}
    )
