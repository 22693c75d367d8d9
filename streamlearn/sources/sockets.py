"""Socket text source for testing a model manually."""

from pyspark.sql import DataFrame, SparkSession


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a listening socket into a single `words` column.

    The socket source is not replayable, so lines sent during an outage are lost.
    """
    return spark.readStream.load(format="socket", host=host, port=port).toDF("words")
