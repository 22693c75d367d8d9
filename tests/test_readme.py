"""Check that the README examples run and that every built-in job is documented."""

import re
from pathlib import Path

from streamlearn.cli.ready_made import discover_builtin_jobs

ROOT = Path(__file__).parent.parent


def test_readme_python_examples_run(spark, made_up, tmp_path, capsys):
    for example in re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ):
        patched_example = example.replace('"data"', repr(made_up.path)).replace(
            "jobs/", f"{tmp_path}/"
        )
        exec(patched_example, {"spark": spark})
    stdout = capsys.readouterr().out
    assert "a quiet lake" in stdout and "cluster_no" in stdout


def test_all_builtin_jobs_are_documented():
    jobs_doc = (ROOT / "docs" / "jobs.md").read_text()
    assert [
        name for name in discover_builtin_jobs() if f"`{name}`" not in jobs_doc
    ] == []
