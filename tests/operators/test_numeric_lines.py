import random
import struct

import numpy as np
import pytest

from streamlearn.models import create_local_df
from streamlearn.operators.numeric_lines import check_points, check_vectors
from streamlearn.operators.point_files import (
    export_lines,
    generate_points,
    with_text_lines,
)
from tests.brute_force import parse_numeric
from tests.compare import assert_rows

VECTOR_LINES = [
    "[1.5,0,-3.0E-4]",
    "(3,[0,2],[1.5,-3e4])",
    "( 3, [ ], [ ] )",
    "[ .5 , 2. , +7 ]",
]
POINT_SCHEMA = "id int, label double, features array<double>"


def generate_corrupted_lines(lines, count):
    """Lines with up to two characters inserted, dropped or replaced; made up for the test."""
    rng = random.Random(0)
    for _ in range(count):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(line) + 1)
            replacement = rng.choice(["", *"[](), .e-0139\n"])
            line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
        yield line


@pytest.mark.parametrize("labelled", [False, True])
def test_corrupted_line_validation_matches_reference_parser(spark, labelled):
    valid_lines = (
        [f"(1, {vector})" for vector in VECTOR_LINES] if labelled else VECTOR_LINES
    )
    records = [
        {"raw": line, "line": line}
        for line in set(generate_corrupted_lines(valid_lines, 30_000))
    ]
    lines_df = create_local_df(spark, records, "raw string, line string").repartition(2)
    validated_df = (
        check_points(lines_df, 3, classes=2) if labelled else check_vectors(lines_df, 3)
    )
    for row in validated_df.collect():
        reason, label, features = parse_numeric(
            row.raw, labelled, 3, 2 if labelled else None
        )
        assert (row.reason, row.features) == (reason, features), row.raw
        assert label is None or row.label == label


def test_finite_doubles_round_trip_exactly(spark, folder):
    numbers = np.array(struct.unpack("900d", random.Random(0).randbytes(7200)))
    vectors = np.array_split(
        np.append(numbers[np.isfinite(numbers)], [5e-324, -0.0]), 200
    )
    records = [(n, -2.5 * n, vector.tolist()) for n, vector in enumerate(vectors)]
    lines_df = with_text_lines(spark.createDataFrame(records, POINT_SCHEMA))
    parsed_df = check_points(lines_df.selectExpr("id", "point_line AS line"))
    assert_rows(parsed_df.select("id", "label", "features"), records, tolerance=0)
    export_lines(lines_df, folder / "points", labelled=True)
    with pytest.raises(FileExistsError):
        export_lines(lines_df, folder / "points", labelled=True)


def test_generated_points_are_independent_of_input_order(spark):
    def generate_lines(corners, seed):
        points_df = generate_points(
            spark.createDataFrame(corners, POINT_SCHEMA), ["id"], 2, 3, 6, seed
        )
        return {row.line for row in points_df.collect()}

    corners = [(n, 1.0, [10.0, -10.0]) for n in range(20)]
    lines = generate_lines(corners, seed=1)
    assert len(lines) == 20 * 3 * 2
    assert lines == generate_lines(corners[::-1], seed=1)
    assert lines.isdisjoint(generate_lines(corners, seed=2))
