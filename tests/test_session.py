"""Where jobs write: the session's shared folder and fresh per-run folders."""

from ledgerline.session import OUTPUT_DIR_CONF, fresh_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get(OUTPUT_DIR_CONF).rstrip("/")


def test_fresh_dirs_never_repeat(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/job/")
