"""Tests that the README example runs and its job list is complete."""

import re
from pathlib import Path

from dyadlake.plans.catalog import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_python_example_runs(spark, small_dir, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    namespace = {"spark": spark, "data_dir": small_dir, "lake_root": str(tmp_path)}
    exec(example, namespace)
    assert "rank_spread" in namespace["seeds"].columns
    assert not namespace["audit"].where("NOT conforms").isEmpty()
    assert dict(namespace["agreement"].collect())["grim_trigger"] > 0.9
    assert not namespace["winners"].isEmpty()
