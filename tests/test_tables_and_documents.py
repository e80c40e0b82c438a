import json
import os

from eventlog_fixture import lines_df

from tidepool.plans.jobmetrics import app_documents, fan_out_documents


def test_documents_drop_secret_settings_and_keep_nulls(spark):
    doc = json.loads(app_documents(lines_df(spark)).first().document)
    assert doc["app_status"] == "Complete" and doc["cpu_time"] == 3 and doc["failure_reason"] == "boom"
    assert doc["properties"]["spark.executor.cores"] == "4"
    assert not any("password" in k.lower() for k in doc["properties"])
    assert len([k for k in doc if k != "properties"]) == 27


def test_fan_out_replay_overwrites_its_batch(spark, tmp_path):
    docs = app_documents(lines_df(spark))
    folder, topic = str(tmp_path / "files"), str(tmp_path / "topic")
    fan_out_documents(docs, 7, folder, topic_stand_in=topic)
    fan_out_documents(docs, 7, folder, topic_stand_in=topic)
    assert spark.read.text(os.path.join(folder, "batch_id=7")).count() == 1
    assert spark.read.parquet(topic).count() == 2  # at least once to the topic
