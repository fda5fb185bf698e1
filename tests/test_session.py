"""Jobs that write use fresh folders under the session's shared checkpoint folder."""

from __future__ import annotations

from portlens.session import new_work_dir, shared_dir


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_work_dir(spark, "lake"), new_work_dir(spark, "lake")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/lake-") and b.startswith(root.rstrip("/") + "/lake-")
    assert shared_dir(spark) == root
