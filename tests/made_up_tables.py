"""Small synthetic input tables with a high proportion of edge cases.

All data, including the corrupted text and bytes, is generated for the tests. Each table is a
directory of two Parquet files, and one hot sender key accounts for a third of the records.
"""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_EPOCH_SECONDS = (
    1_700_000_040  # aligned to a minute, so it starts an even-numbered round
)
FIRST_ROUND = START_EPOCH_SECONDS // 30

# Input for `write_records`: two topics with opposite labels per word, plus a malformed line.
OPPOSITE_LABEL_RECORDS = [
    *(("topic-0", line, -1) for line in ("1;river", "0;engine", "no label")),
    *(("topic-1", line, -1) for line in ("0;river", "1;engine")),
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_COLUMNS = {
    "topic": pa.string(),
    "msg_partition": pa.int32(),
    "msg_offset": pa.int64(),
    "msg_key": pa.binary(),
    "msg_value": pa.binary(),
    "msg_ts": _TIMESTAMP_TYPE,
    "ts_type": pa.int32(),
}
_LINE_COLUMNS = {
    "file_id": pa.int64(),
    "line_no": pa.int64(),
    "file_name": pa.string(),
    "file_ts": _TIMESTAMP_TYPE,
    "line": pa.string(),
}
COLUMNS = {
    "input_messages": _RECORD_COLUMNS,
    "training_messages": _RECORD_COLUMNS,
    "labelled_texts": {"id": pa.int64(), "label": pa.int32(), "words": pa.string()},
    "unlabelled_texts": {"id": pa.int64(), "text": pa.string()},
    "vector_lines": _LINE_COLUMNS,
    "point_lines": _LINE_COLUMNS,
    "regression_lines": {**_LINE_COLUMNS, "folder": pa.string()},
    "binary_lines": {**_LINE_COLUMNS, "folder": pa.string()},
    "start_centres": {
        "set_name": pa.string(),
        "cluster_no": pa.int32(),
        "centre": pa.list_(pa.float64()),
        "weight": pa.float64(),
    },
    "model_log": {
        "model_version": pa.int64(),
        "topic": pa.string(),
        "intercept": pa.float64(),
        "committed_at": _TIMESTAMP_TYPE,
    },
    "model_weights": {
        "model_version": pa.int64(),
        "bucket_no": pa.int32(),
        "coef": pa.float64(),
    },
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "orders": {"o_orderkey": pa.int64(), "o_custkey": pa.int64()},
    "lineitem": {
        "l_orderkey": pa.int64(),
        "l_partkey": pa.int64(),
        "l_quantity": pa.float64(),
    },
}

THEMES = [
    ["river", "lake", "Żuraw", "rain"],
    ["engine", "Wheel", "поезд", "track"],
    ["bread", "salt", "パン", "oven"],
    ["violin", "drum", "ΦΩΣ", "choir"],
]
_FILLER_WORDS = ["the", "a", "of", "and", "very", "🚀"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\n",
    " lead",
    "trail \r\n",
    "two  gaps\vhere",
    "no break",
    "ΑΣ-Α İ",
]
EDGE_CASE_VECTORS = [
    *(
        "",
        " ",
        "[]",
        "# comment",
        "[1,2",
        "[1,,3]",
        "[1,2,3]]",
        "[1,2,3]\n",
        "[1\t,2,3]",
    ),
    *("[1 2,3,4]", "[NaN,1,2]", "[Infinity,1,2]", "[1e999,1,2]", "[null,1,2]"),
    *("[0x1,1,2]", "[1d,1,2]", "[.,1,2]"),
    *("[1,2]", "[1,2,3,4]", f"[{','.join(['1.5'] * 5000)}]", " [ +1. , .5 , -2E+0 ] "),
    *(
        "(3,[],[])",
        "( 3 , [ 0 , 2 ] , [ 1 , 2 ] )",
        "(003,[01],[4])",
        "(8,[7],[1])",
        "(0,[],[])",
    ),
    *(
        "(3,[2,0],[1,2])",
        "(3,[1,1],[1,2])",
        "(3,[3],[1])",
        "(3,[0],[])",
        "(3,[-1],[1])",
    ),
    *(
        "(3.0,[0],[1])",
        "(3,[0],[1e999])",
        f"({10**25},[{10**24}],[1])",
        f"(3,[{10**25}],[1])",
    ),
]
_EDGE_CASE_LABELS = [
    " 1 ",
    "+0",
    "01\t",
    "-0",
    "",
    "x",
    "0.5",
    "-1",
    "7",
    "١",
    2**31,
    -(2**31),
]
_CORNERS = [(10, 10, 10), (-10, -10, 10), (-10, 10, -10), (10, -10, -10)]


def at(seconds):
    """Return the timestamp `seconds` after `START_EPOCH_SECONDS`, in epoch microseconds."""
    return round((START_EPOCH_SECONDS + seconds) * 1_000_000)


def write_table(folder: Path, table_name: str, rows, files=2) -> None:
    """Append row tuples to a table as new Parquet files."""
    schema = pa.schema(COLUMNS[table_name])
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    for n in range(files):
        path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(records[n::files], schema), table_dir / "_draft"
        )
        (table_dir / "_draft").rename(path)


def write_records(folder: Path, table_name: str, entries) -> None:
    """Append (topic, text, second) records from one sender, with sequential zero-based offsets."""
    start_offset = sum(
        pq.read_metadata(path).num_rows
        for path in folder.glob(f"{table_name}.parquet/*")
    )
    records = [
        (
            topic,
            0,
            offset,
            b"ann",
            None if text is None else text.encode(),
            at(second),
            0,
        )
        for offset, (topic, text, second) in enumerate(entries, start_offset)
    ]
    write_table(folder, table_name, records, files=1)


def write_file(path: Path, lines, second) -> None:
    """Write a text file in place and set its mtime to `START_EPOCH_SECONDS + second`."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    os.utime(path, (START_EPOCH_SECONDS + second, START_EPOCH_SECONDS + second))


def write_synthetic_tables(folder: Path, **overrides) -> Path:
    """Write all tables, replacing the default rows of any table named in `overrides`."""
    for table_name, rows in {**generate_synthetic_rows(), **overrides}.items():
        write_table(folder, table_name, rows)
    return folder


def generate_synthetic_rows():
    rng = random.Random(7)
    return {
        **_generate_messages(rng),
        **_texts(rng),
        **_lines(rng),
        **_generate_model_tables(rng),
        **_generate_other_tables(rng),
    }


def _generate_text(rng, theme):
    word_pools = [THEMES[theme]] * 3 + [
        _FILLER_WORDS,
        _FILLER_WORDS,
        rng.choice(THEMES),
    ]
    return " ".join(
        rng.choice(rng.choice(word_pools)) for _ in range(rng.randint(1, 9))
    )


def _generate_messages(rng):
    def build_records(entries):
        senders = [None, b"", b"\xff", b"\xfe", "é".encode(), b"Ann", b"ann", b"bob"]
        senders += [b"zoe", b"eve", *[b"hot"] * 5]
        return [
            (topic, n % 3, 2 * n, rng.choice(senders), value, at(second), 0)
            for n, (topic, value, second) in enumerate(entries)
        ]

    edge_case_values = [
        None,
        b"caf\xe9 river",
        b"\xed\xa0\x80",
        *map(str.encode, EDGE_CASE_TEXTS),
    ]
    live_values = [_generate_text(rng, n % 4).encode() for n in range(150)] + [
        b"lake " * 3000,
        b"1;river",
    ]
    inputs = [
        (topic, value, rng.choice([-4000, -31, 0, 29.999999, 30, 45, 61, 95, 130]))
        for topic in ("input", "hello")
        for value in live_values + edge_case_values
    ]
    inputs += [
        ("", b"rain", 1),
        ("007", None, 2),
        ("a/b=c %", b"salt", -START_EPOCH_SECONDS - 1.5),
    ]

    training = []
    # The first topic has both labels from round 0 on, the second only from round 3.
    for topic, earliest in (("topic-0", -30), ("topic-1", 31), ("topic-2", -60)):
        for n in range(240):
            theme = n % 4
            label = {"topic-0": theme // 2, "topic-1": theme % 2, "topic-2": theme}[
                topic
            ]
            line = f"{label};{_generate_text(rng, theme)}"
            training.append((topic, line.encode(), rng.uniform(earliest, 170)))
        edge_case_lines = [f"{label};river".encode() for label in _EDGE_CASE_LABELS]
        edge_case_lines += [None, b"3", b"0;dd;ee", b"1;\xe2\x82;x", b"\xff;x"]
        edge_case_lines += [f"1;{text}".encode() for text in EDGE_CASE_TEXTS]
        training += [(topic, line, rng.uniform(40, 170)) for line in edge_case_lines]
    training += [("topic-1", b"1;engine", -100), ("topic-0", b"x;y", -200)]
    return {
        "input_messages": build_records(inputs),
        "training_messages": build_records(training)[1:],
    }


def _texts(rng):
    labelled = [(n // 2 - 20, n % 2, _generate_text(rng, n % 2)) for n in range(300)]
    labelled += [(1, label, "river") for label in (None, -1, 2)] + [
        (2, 1, None),
        (3, 0, "a;b;c"),
    ]
    labelled += [(4, 1, text) for text in EDGE_CASE_TEXTS] + labelled[:5]
    texts = [_generate_text(rng, n % 4) for n in range(200)]
    texts += [None, "RIVER lake", "lake river", *EDGE_CASE_TEXTS]
    documents = [
        " ".join(_generate_text(rng, n % 2) for _ in range(n % 7 + 1))
        for n in range(120)
    ]
    labels = [(n, n % 2) for n in range(80)] + [(80, None), (81, 5), (120, 1), (999, 0)]
    return {
        "labelled_texts": labelled,
        "unlabelled_texts": [(n // 3, text) for n, text in enumerate(texts)]
        + [(0, texts[0])],
        "documents": list(enumerate([*documents, None, ""])),
        "labels": labels,
    }


def _lines(rng):
    def split_into_files(lines, seconds, folders=(None,)):
        """Distribute lines round-robin across files with duplicate names and out-of-order timestamps."""
        file_specs = [(second, folder) for second in seconds for folder in folders]
        rng.shuffle(file_specs)
        rng.shuffle(lines)
        return [
            (file_id, line_no, f"{file_id % 3}.txt", at(second), line, folder)
            for file_id, (second, folder) in enumerate(file_specs)
            for line_no, line in enumerate(lines[file_id :: len(file_specs)], 1)
        ]

    def sample_vector(cluster):
        # Multiples of 1/8 sum exactly, so a split cluster's halves always get the same points.
        return str([coord + rng.randrange(48) / 8 for coord in _CORNERS[cluster]])

    def generate_labelled_lines(label_fn):
        points = [[round(rng.gauss(0, 1), 3) for _ in range(8)] for _ in range(600)]
        margins = [
            1.5 * p[0] - p[1] + 0.8 * p[2] + 0.5 * p[5] + rng.gauss(0, 1)
            for p in points
        ]
        lines = [
            f"({label_fn(margin)}, {point})" for margin, point in zip(margins, points)
        ]
        return (
            lines
            + edge_case_points
            + [f"({label},{[1] * 8})" for label in ("2", "0.5", "-0", "1e0")]
        )

    edge_case_points = [f"(1,{vector})" for vector in EDGE_CASE_VECTORS]
    edge_case_points += [
        "(,[1,2,3])",
        "(x,[1,2,3])",
        "(NaN,[1,2,3])",
        "(1e999,[1,2,3])",
        "[1,2,3]",
    ]
    edge_case_points += [
        " ( -2.5 , [1,2,3] ) ",
        "(-0,[9,9,9])",
        "(1,[1,2,3]",
        "(3,[0],[1])",
    ]
    vectors = split_into_files(
        [sample_vector(n % 4) for n in range(200)] + EDGE_CASE_VECTORS,
        [0, 4.999999, 5, 9, 21, 25],
    )
    # One batch omits a cluster's points, making it a dying cluster; another has no valid lines.
    vectors += [
        (90, n + 1, "0.txt", at(16), sample_vector(n % 3), None) for n in range(30)
    ]
    vectors += [(91, 1, "1.txt", at(11), "[1,2", None)]
    points = [f"({n % 4}, {sample_vector(n % 4)})" for n in range(160)] + [
        "(0,[50,50,50])"
    ] * 20
    folders = ("training", "training", "test", "other")
    early_test_rows = [(99, 1, "0.txt", at(-7), f"(1,{[1] * 8})", "test")]
    seconds = [0, 6, 17]
    return {
        "vector_lines": vectors,
        "point_lines": split_into_files(
            points + edge_case_points, [-3, 2, 3, 7, 12, 17, 22, 40]
        ),
        "regression_lines": split_into_files(
            generate_labelled_lines(lambda m: round(m, 3)), seconds, folders
        )
        + early_test_rows,
        "binary_lines": split_into_files(
            generate_labelled_lines(lambda m: int(m > 0)), seconds, folders
        )
        + early_test_rows,
    }


def _generate_model_tables(rng):
    centre_sets = {
        "near": [[c / 10 for c in corner] for corner in _CORNERS],
        "stray": [[9, 9, 9], [500, 500, 500], [-5, -5, 0], [-900, 0, 0]],
        "wide": [[rng.randint(-12, 16) for _ in range(3)] for _ in range(31)],
    }
    centre_sets["wide"].append(centre_sets["wide"][0])
    # Version 5 commits after version 7, version 8 has no lines, and version 12 is never logged.
    model_log = [
        (3, "topic-0", -0.2, at(-40)),
        (5, "topic-1", 0.1, at(61)),
        (7, "topic-0", 0.0, at(30)),
    ]
    model_log += [(8, "unknown", 0.3, at(95)), (9, "topic-1", -0.4, at(95))]
    return {
        "start_centres": [
            (name, n, centre, 0.5)
            for name in centre_sets
            for n, centre in enumerate(centre_sets[name])
        ],
        "model_log": model_log,
        "model_weights": [
            (version, bucket_no, round(rng.gauss(0, 1), 1) + version / 97)
            for version in (3, 5, 7, 9, 12)
            for bucket_no in rng.sample(range(1000), 900)
        ],
    }


def _generate_other_tables(rng):
    def sample_embedding(cluster):
        return [cluster + rng.randrange(8) / 8 for _ in range(64)]

    edge_cases = [
        None,
        [],
        [0.1, -0.0, 1e-40],
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    embeddings = [
        (n - 10, sample_embedding(rng.randrange(4)), n % 5 or None) for n in range(70)
    ]
    customers = [2**40 + n for n in range(25)] + [None]
    line_items = [
        (rng.randrange(210), rng.randrange(30), rng.randint(1, 50)) for _ in range(500)
    ]
    line_items += [
        (1, None, 5),
        (1, 2, None),
        (1, 2, float("nan")),
        (1, 2, float("inf")),
        line_items[0],
    ]
    return {
        "embeddings": embeddings
        + [(n - 20, vector, 1) for n, vector in enumerate(edge_cases)],
        "orders": [(n, rng.choice(customers)) for n in range(200)],
        "lineitem": line_items,
    }
