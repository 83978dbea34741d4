"""Where jobs write: below the session's checkpoint folder, a fresh folder
per run."""

from __future__ import annotations

from keywise.workspace import exists, new_folder, shared_dir


def test_new_folders_are_fresh_and_below_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    a, b = new_folder(spark, "job"), new_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not exists(spark, a)


def test_an_existing_setting_is_kept(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == before.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() == before
