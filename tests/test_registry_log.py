"""The registry's log: what jobs append to it, later jobs read; two writers never clash."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from feedlearn.operators.runlog import REGISTRY_DIR, VERSION_SCHEMA, open_registry
from feedlearn.plans import registry
from feedlearn.session import run_dir
from feedlearn.sources.tables import VERSIONS
from tests.conftest import tables


@pytest.fixture
def lasting(spark):
    """A log folder that all jobs of the session share."""
    spark.conf.set(REGISTRY_DIR, run_dir(spark, "test-registry"))
    yield spark
    spark.conf.unset(REGISTRY_DIR)


def champions(spark, folder):
    return {r.model_name: r for r in registry.champion_lookup(spark, folder).collect()}


def test_a_promotion_shows_in_later_lookups(lasting):
    folder = tables("sf0.01")
    before = champions(lasting, folder)
    made = {r.model_name: r for r in registry.promote_latest_challenger(lasting, folder, force=True).collect()}
    after = champions(lasting, folder)
    stages = registry.registry_current_stages(lasting, folder).where("stage = 'Production'").collect()
    assert {m: r.champion_version for m, r in before.items()} == {m: r.champion_version for m, r in made.items()}
    for model, r in made.items():
        assert r.promoted and r.new_champion == r.challenger_version == after[model].champion_version
        assert [s.version for s in stages if s.model_name == model] == [r.challenger_version]
    # The versions without a stage are now older than the champion, and still come next.
    again = {r.model_name: r for r in registry.promote_latest_challenger(lasting, folder).collect()}
    assert all(r.champion_version == after[m].champion_version for m, r in again.items())


def test_without_a_log_lookups_see_the_tables_alone(spark):
    folder = tables("sf0.01")
    before = champions(spark, folder)
    registry.promote_latest_challenger(spark, folder, force=True).collect()
    assert champions(spark, folder) == before


def test_writers_at_the_same_time_get_versions_of_their_own(spark):
    log_dir = run_dir(spark, "test-registry")

    def register(_):
        log = open_registry(spark, tables("sf0.001"), log_dir)

        def decide():
            number = (log.versions().where("model_name = 'shared'").agg(F.max("version")).first()[0] or 0) + 1
            return {VERSIONS: spark.createDataFrame([("shared", number, None, None, None, None)], VERSION_SCHEMA)}

        log.commit(decide)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(register, range(8)))
    made = open_registry(spark, tables("sf0.001"), log_dir).versions().where("model_name = 'shared'")
    assert sorted(r.version for r in made.collect()) == list(range(1, 9))


def test_a_failed_write_leaves_nothing(spark):
    log = open_registry(spark, tables("sf0.001"), run_dir(spark, "test-registry"))
    broken = spark.createDataFrame([("m", 1, None, None, None, None)], VERSION_SCHEMA).withColumn(
        "version", F.raise_error(F.lit("made up for the test")).cast("int")
    )
    with pytest.raises(Exception, match="made up"):
        log.commit(lambda: {VERSIONS: broken})
    assert log.versions().where("model_name = 'm'").isEmpty()
