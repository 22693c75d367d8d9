"""Input table readers for the predefined jobs."""

from functools import partial

from pyspark.sql import DataFrame, functions as F

from streamlearn.models import State
from streamlearn.operators.kmeans import load_clusters
from streamlearn.operators.numeric_lines import check_points, check_vectors
from streamlearn.operators.quarantine import filter_valid_rows
from streamlearn.operators.records import check_labelled_lines, check_messages
from streamlearn.sources.folders import assign_batch_ids
from streamlearn.sources.tables import Tables

# The default batch interval and the feature dimension for each feed type.
BATCH_SECONDS = 5
CLUSTER_DIMENSION = 3
REGRESSION_DIMENSION = 8

# The function that parses and validates the lines of each feed, by table name.
FEEDS = {
    "vector_lines": partial(check_vectors, dimension=CLUSTER_DIMENSION),
    "point_lines": partial(check_points, dimension=CLUSTER_DIMENSION),
    "regression_lines": partial(check_points, dimension=REGRESSION_DIMENSION),
    "binary_lines": partial(check_points, dimension=REGRESSION_DIMENSION, classes=2),
}


def valid_lines(tables: Tables, feed: str, *folders: str) -> DataFrame:
    """Return a feed's valid, parsed lines, optionally filtered by folder."""
    return filter_valid_rows(
        FEEDS[feed](_filter_by_folders(tables.read(feed), folders))
    )


def read_line_stream(
    tables: Tables, feed: str, *folders: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Read a feed as a stream of parsed lines with their validation results and `batch_id`."""
    return FEEDS[feed](
        assign_batch_ids(
            _filter_by_folders(tables.stream(feed), folders), batch_seconds
        )
    )


def start_centres(tables: Tables, set_name: str) -> State:
    """Load the named set of initial cluster centres."""
    return load_clusters(
        tables.read("start_centres").filter(F.col("set_name") == set_name)
    )


def read_binary_labelled_lines(tables: Tables, *topics: str) -> DataFrame:
    """Read valid training lines labelled 0 or 1, optionally filtered by topic."""
    return filter_valid_rows(
        check_labelled_lines(tables.training_messages.read(topics), classes=2)
    )


def read_message_texts(tables: Tables, *topics: str) -> DataFrame:
    """Read input messages that contain text, optionally filtered by topic."""
    return filter_valid_rows(check_messages(tables.input_messages.read(topics)))


def _filter_by_folders(lines: DataFrame, folders: tuple[str, ...]) -> DataFrame:
    return lines.filter(F.col("folder").isin(*folders)) if folders else lines
