"""Session helpers: recommended settings and run folders."""

from __future__ import annotations

from blotter.session import RECOMMENDED_CONF, apply_recommended_conf, checkpoint_root, run_folder


def test_recommended_conf_applies(spark):
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        apply_recommended_conf(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root) and b.startswith(root)
