import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from streamlearn.llm.license_templates import TEMPLATES
from streamlearn.llm.licenses import UNKNOWN, scan_licenses
from streamlearn.llm.scratch import Scratch
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

FILES_SCHEMA = "doc_id long, path string, text string"


def wording(license_id):
    return max((text for spdx, text in TEMPLATES if spdx == license_id), key=len)


def format_license_header(text):
    """Format text as a comment header with a dummy copyright line and eight words per line."""
    words = text.split()
    lines = [" ".join(words[n : n + 8]) for n in range(0, len(words), 8)]
    copyright_line = "Copyright 2031 Wug Ltd. All rights reserved."
    return "".join(f"// {line}\n" for line in [copyright_line, *lines])


def test_detects_and_classifies_notices_at_any_position(spark):
    license_ids = [
        "MIT",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "ISC",
    ]
    expected = {
        format_license_header(wording(name)) + "int main() {}": name
        for name in license_ids
    }
    expected |= {
        format_license_header(wording("LGPL-2.1")): "LGPL-2.1",
        format_license_header(wording("AGPL-3.0")): "AGPL-3.0",
        format_license_header(wording("MPL-1.1")): "MPL-1.1",
        generate_text(0, 100_000) + "\nReleased under the MIT License.": "MIT",
        generate_text(1, 50)
        + " released!! under!! the!! MIT!! licence.!! "
        + generate_text(2, 50): "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "# SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "(c) Wug Ltd. All rights reserved.": "LicenseRef-Proprietary",
        "All rights reserved. Licensed under the MIT License.": "MIT",
        "License: Apache-2.0": "Apache-2.0",
        "MIT License": "MIT",
        "All rights reserved. Nur mit Erlaubnis.": "LicenseRef-Proprietary",
        "Copyright Wug Ltd. Erstellt mit Liebe.": None,
        "Copyright 2031 MIT": None,
        "Copyright Wug Ltd. Needs Apache 2.0 to run.": None,
        "Copyright Wug Ltd.\nSoftware version 2.1": None,
        "Licensed under section 2.1": None,
        "They lost a driving license under the bridge and could not find it.": None,
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    files_df = create_df(
        spark, [(n, f"{n}.c", text) for n, text in enumerate(expected)], FILES_SCHEMA
    )
    actual = dict(scan_licenses(files_df).select("doc_id", "license").collect())
    assert actual == dict(enumerate(expected.values()))


def test_detects_every_template_regardless_of_line_wrapping(spark):
    def wrap_header(text, width, prefix):
        lines = textwrap.wrap(" ".join(text.split()), width, break_long_words=False)
        return "".join(f"{prefix}{line}\n" for line in lines) + ("" if prefix else "\n")

    code = "if (source and not binary) return copy(data, name) or use(any, version);\n"
    headers = [
        (name, wrap_header(text, width, prefix) + code)
        for name, text in TEMPLATES
        for width, prefix in [(16, "// "), (30, ""), (50, "# "), (80, " * ")]
    ]
    files_df = create_df(
        spark,
        [(n, f"{n}.c", text) for n, (_, text) in enumerate(headers)],
        FILES_SCHEMA,
    )
    result = scan_licenses(files_df).select("doc_id", "license", "similarity")
    assert_rows(result, [(n, name, 1.0) for n, (name, _) in enumerate(headers)])


def test_notice_includes_continuation_lines(spark):
    expected = {
        "Released under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under\nCC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licenced under\r\n\r\nCC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{generate_text(0, 50)}. Released under\nCC BY-SA\n4.0. {generate_text(1, 50)}": "CC-BY-SA-4.0",
        "/*\nLicensed under\nthe ISC\nLicense\n*/\nif (a or not any) use(this, data);": "ISC",
        "The birds were released\non the commons.\n\nThey have a wide domain.": None,
    }
    files_df = create_df(
        spark, [(n, f"{n}.c", text) for n, text in enumerate(expected)], FILES_SCHEMA
    )
    assert_rows(
        scan_licenses(files_df).select("doc_id", "license"),
        enumerate(expected.values()),
    )


def test_inherits_from_nearest_license_file(spark):
    mit_path = "r/LICENSE"
    gpl_path = "r/vendor/COPYING.txt"
    bsd_path = "/LICENSE.md"
    files = {
        mit_path: (wording("MIT"), "MIT", "own", mit_path),
        "r/a.c": ("code", "MIT", "inherited", mit_path),
        "./r//deep/er/b.c": (None, "MIT", "inherited", mit_path),
        "r/c.c": ("Licensed under the ISC License.", "ISC", "own", "r/c.c"),
        "r/license.py": ("code", "MIT", "inherited", mit_path),
        gpl_path: (wording("GPL-3.0"), "GPL-3.0", "own", gpl_path),
        "r/vendor/x/d.c": ("", "GPL-3.0", "inherited", gpl_path),
        "r/vendored/e.c": ("", "MIT", "inherited", mit_path),
        "r/own/LICENSE": (None, UNKNOWN, "own", "r/own/LICENSE"),
        "r/own/f.c": ("", UNKNOWN, "inherited", "r/own/LICENSE"),
        bsd_path: (wording("BSD-3-Clause"), "BSD-3-Clause", "own", bsd_path),
        "rr/g.c": ("", "BSD-3-Clause", "inherited", bsd_path),
        None: ("code", None, "none", None),
    }
    files_df = create_df(
        spark,
        2 * [(None, path, text) for path, (text, *_) in files.items()],
        FILES_SCHEMA,
    )
    result = scan_licenses(
        files_df.selectExpr("*", "1 AS license", "2 AS directory", "3 AS notice")
    )
    expected = [(path, *license_info) for path, (_, *license_info) in files.items()]
    assert_rows(result.drop("doc_id", "similarity"), 2 * expected)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "license red red green"),
        ("B", "license blue"),
        ("C", "license blue"),
    ]

    def extract_terms(text):
        return [*text.split(), *pairwise(text.split())]

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in set(extract_terms(template))
        )
        term_freq = Counter(term for term in extract_terms(text) if term in doc_freq)
        weights = {
            t: (1 + math.log(n)) * math.log(1 + 3 / doc_freq[t])
            for t, n in term_freq.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(text, template):
        return sum(
            vectorize(text).get(term, 0) * weight
            for term, weight in vectorize(template).items()
        )

    texts = [
        "license red green green green blue unheard",
        "blue license",
        "license blue",
    ]
    files_df = create_df(
        spark, [(n, "a", text) for n, text in enumerate(texts)], FILES_SCHEMA
    )
    result = scan_licenses(files_df, templates).select(
        "doc_id", "license", "similarity"
    )
    expected = [
        (n, name, cosine(texts[n], dict(templates)[name]))
        for n, name in enumerate("AC")
    ]
    assert_rows(result, [*expected, (2, "C", 1.0)])


@pytest.mark.parametrize("rows", [[], [(1, "LICENSE", "text")]])
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, rows):
    plans, original_table = [], Scratch.table

    def record_plan(scratch, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_table(scratch, df)

    monkeypatch.setattr(Scratch, "table", record_plan)
    assert scan_licenses(create_df(spark, rows, FILES_SCHEMA)).count() == len(rows)
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )
