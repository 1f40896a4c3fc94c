"""Test the Spark session used for iterative algorithms."""

from pyspark.sql import SparkSession

from riskweave.session import create_iterative_session
from riskweave.sources.scratch import SHARED_FOLDER_SETTING


def test_iterative_session_inherits_core_config_set_after_startup(spark, tmp_path):
    parent = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {SHARED_FOLDER_SETTING: str(tmp_path)},
    )
    iterative = create_iterative_session(parent)
    assert iterative.conf.get(SHARED_FOLDER_SETTING) == str(tmp_path)
    assert [
        session.conf.get("spark.sql.adaptive.enabled")
        for session in (parent, iterative)
    ] == ["true", "false"]
