"""Test session settings and memory release for materialized steps."""

import re
from contextlib import ExitStack
from pathlib import Path

import numpy as np

from dyadlake.llm.steps import STEP_SETTINGS, session_settings, store


def test_settings_are_restored_only_after_last_overlapping_job_ends(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(codec_key)
    with ExitStack() as second_job:
        with session_settings(spark, STEP_SETTINGS):
            second_job.enter_context(session_settings(spark, STEP_SETTINGS))
        assert spark.conf.get(codec_key) == STEP_SETTINGS[codec_key] != original_codec
    assert spark.conf.get(codec_key) == original_codec


def test_store_releases_freed_python_memory_to_os(spark):
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            // 1024
        )

    blocks = [np.ones(2**12) for _ in range(4000)]
    # Retain a few blocks so the allocator cannot trim the heap automatically.
    blocks = blocks[99::100]
    rss_before = get_rss_mb()
    assert store(spark.range(len(blocks))).count() == 40
    assert get_rss_mb() < rss_before - 60
