"""Scratch folders live under the session's checkpoint folder and never repeat."""

from marketbars.session import checkpoint_root, scratch_dir


def test_scratch_folders_are_unique_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert configured and root.rstrip("/").endswith(configured.rstrip("/").split(":")[-1])
    a, b = scratch_dir(spark, "load"), scratch_dir(spark, "load")
    assert a != b and a.startswith(root) and b.startswith(root)
