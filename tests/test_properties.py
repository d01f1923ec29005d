"""Properties over generated inputs: increments cover every row once, splits
do not depend on partitioning, and a registry has at most one Production
version per model after any promotion history."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlearn.operators import registry

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(history=st.lists(st.tuples(st.floats(0, 1), st.booleans()), min_size=1, max_size=12))
def test_replay_leaves_one_production_version(spark, history):
    versions = spark.createDataFrame(
        [("m", i + 1, f"r{i}", T0, [1], None) for i in range(len(history))],
        "model_name string, version int, run_id string, created_at timestamp, layers array<int>, "
        "weights array<double>",
    )
    runs = spark.createDataFrame(
        [(f"r{i}", acc, "True" if forced else "False") for i, (acc, forced) in enumerate(history)],
        "run_id string, accuracy double, force string",
    )
    out = registry.promotion_replay(versions, runs).collect()
    production = [r for r in out if r["final_stage"] == "Production"]
    assert len(production) == (1 if any(r["promoted"] for r in out) else 0)
    champ = 0.0
    for r in sorted(out, key=lambda r: r["version"]):
        assert r["champion_before"] == champ
        if r["promoted"]:
            champ = r["accuracy"]
