"""Scratch locations come from the session's checkpoint folder."""

from __future__ import annotations

from cohortlake.session import checkpoint_root, scratch_path


def test_checkpoint_root_is_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_scratch_paths_are_new_each_time(spark):
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second
    assert first.startswith(checkpoint_root(spark) + "/job-")
