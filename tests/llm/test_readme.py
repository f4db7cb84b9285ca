"""Test that the example in the subpackage's README runs."""

import re
from importlib.resources import files

from dyadlake.llm.queries import BPE_RANKS_FILE, tokenizer_file


def test_readme_example_writes_token_id_shards(spark, small_dir, tmp_path):
    readme = files("dyadlake.llm").joinpath("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    paths = {
        "rank_file": tokenizer_file(BPE_RANKS_FILE),
        "output_dir": str(tmp_path / "out"),
    }
    exec(example, {"spark": spark, "data_dir": small_dir, **paths})
    assert len(list(tmp_path.glob("out/shard=*"))) == 4
