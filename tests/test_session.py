"""The shared work folder comes from the session's checkpoint setting."""

from feedlearn.session import run_dir, shared_dir


def test_shared_dir_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = shared_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    else:
        assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(folder + "/feedlearn/job-")
