"""Write vectors and labelled points as text input files for online models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from streamlearn.errors import RoundTripError
from streamlearn.execution import map_concurrently
from streamlearn.functions.algebra import (
    is_finite,
    is_finite_vector,
    deterministic_uniform,
)
from streamlearn.functions.vector_text import point_line, vector_line
from streamlearn.operators.numeric_lines import check_points, check_vectors
from streamlearn.schemas import TEST, TRAINING
from streamlearn.storage.locations import Location


def generate_points(
    corners_df: DataFrame,
    key_cols: Sequence[str],
    dimension: int,
    num_samples: int,
    side_length: float,
    seed: int,
) -> DataFrame:
    """Sample training and test points uniformly from a hypercube anchored at each labelled corner.

    Each corner produces `num_samples` rows per `folder`, with new `features` and a text `line`: an
    unlabelled vector for training, a labelled point for testing. Sampling depends only on the seed,
    `key_cols`, `copy_no`, `folder` and feature index, so recomputation is deterministic.
    """
    replicated_df = corners_df.select(
        *key_cols,
        "label",
        "features",
        F.explode(F.sequence(F.lit(1), F.lit(num_samples))).alias("copy_no"),
    ).withColumn("folder", F.explode(F.lit([TRAINING, TEST])))
    draws = [
        deterministic_uniform(seed, *key_cols, "copy_no", "folder", F.lit(i))
        for i in range(dimension)
    ]
    features = F.array(
        *(F.col("features")[i] + side_length * draw for i, draw in enumerate(draws))
    )
    vector = vector_line(F.col("features"))
    line = F.when(
        F.col("folder") == TEST, point_line(F.col("label"), vector)
    ).otherwise(vector)
    return replicated_df.withColumn("features", features).withColumn("line", line)


def with_text_lines(points: DataFrame) -> DataFrame:
    """Keep rows with finite `label` and `features`, and add `vector_line` and `point_line`."""
    label = F.col("label")
    features = F.col("features")
    valid_df = points.filter(is_finite(label) & is_finite_vector(features))
    formatted_df = valid_df.withColumn("vector_line", vector_line(features))
    return formatted_df.withColumn(
        "point_line", point_line(label, F.col("vector_line"))
    )


def append_text_files(df: DataFrame, column: str, folder: Location) -> None:
    """Append a column as text files to a folder that readers may be monitoring.

    Spark gives each file a unique name and moves it into place only once it is complete.
    """
    df.select(column).write.mode("append").text(folder.path)


def append_to_folders(points: DataFrame, folders: Mapping[str, Location]) -> None:
    """Append each `line` from `generate_points` to the location named by its `folder` column."""

    def append_to_folder(name: str) -> None:
        append_text_files(points.filter(F.col("folder") == name), "line", folders[name])

    map_concurrently(points.sparkSession, append_to_folder, folders)


def export_lines(df: DataFrame, folder: Location, labelled: bool) -> None:
    """Write the output of `with_text_lines` to a new folder and verify that the values round-trip.

    Both sides are compared by row count and checksum (a sum of hashes) to avoid shuffling rows.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} already holds files")
    append_text_files(df, "point_line" if labelled else "vector_line", folder)
    lines = folder.spark.read.text(folder.path).toDF("line")
    reloaded_df = check_points(lines) if labelled else check_vectors(lines)
    value_cols = "label, features" if labelled else "features"
    checksum_exprs = ("count(*)", f"sum(CAST(xxhash64({value_cols}) AS decimal(20)))")
    if (
        df.selectExpr(*checksum_exprs).first()
        != reloaded_df.selectExpr(*checksum_exprs).first()
    ):
        raise RoundTripError(
            f"the files in {folder.path} do not read back to the written values"
        )
