import re
from pathlib import Path

from tests.llm.corpus import generate_text, write_corpus

GUIDE_PATH = Path(__file__).parents[2] / "docs" / "corpus.md"


def test_guide_example_runs(spark, tmp_path, capsys):
    data_dir = write_corpus(tmp_path, [(n, generate_text(n, 60)) for n in range(3)])
    (example,) = re.findall(r"```python\n(.*?)```", GUIDE_PATH.read_text(), re.DOTALL)
    exec(example.replace("data/", f"{data_dir}/"), {"spark": spark})
    assert "bits_per_byte" in capsys.readouterr().out
