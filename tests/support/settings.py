from contextlib import contextmanager

import pytest

from trawline.operators import queue_stats, robots
from trawline.plans import iteration, joins, seeks
from trawline.sources import archive, keyed, postings


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_scale_plans(spark):
    """Lower all size thresholds so that nothing is small enough to broadcast and ordinary keys are treated as skewed.

    Also set an unusual session time zone to verify that results do not depend on it.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with pytest.MonkeyPatch.context() as patch, spark_settings(spark, settings):
        patch.setattr(joins, "MAX_BROADCAST_HASHES", 3)
        patch.setattr(joins, "ROWS_PER_SALT", 4)
        patch.setattr(iteration, "MIN_ROWS_PER_TASK", 100)
        patch.setattr(iteration, "MIN_TARGETS_PER_LIST", 3)
        patch.setattr(joins, "MAX_PUSHED_VALUES", 2)
        patch.setattr(seeks, "ROWS_PER_PAGE", 2)
        patch.setattr(keyed, "ROWS_PER_BUCKET", 1024)
        patch.setattr(archive, "SCANNED_BYTES", 0)
        patch.setattr(postings, "RARE_DF", 3)
        patch.setattr(postings, "POSTINGS_PER_RUN", 8)
        patch.setattr(postings, "MIN_POSTINGS_PER_BUCKET", 20)
        patch.setattr(robots, "MAX_SCANNED_RULES", 1)
        patch.setattr(queue_stats, "IDLE_SECONDS_PER_ARRAY", 7)
        yield
