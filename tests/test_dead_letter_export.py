"""Exported dead letters can be retried like those of the topic."""

from adpulse.operators.dead_letters import reprocess_dead_letters
from adpulse.plans import jobs
from adpulse.sources.tables import read_table
from tests.frames import assert_same_rows, spark_rows


def test_exported_dead_letters_can_be_retried(spark, sf001):
    exported = jobs.dead_letter_export(spark, sf001)
    letters = read_table(spark, sf001, "dead_letter_messages")
    assert exported.where("failed_at IS NOT NULL AND original_event IS NOT NULL").count() > 0.5 * letters.count()
    lines = spark.read.text(exported.inputFiles())
    again = lines.selectExpr("'dead_letter_queue' AS topic", "0 AS partition", "get_json_object(value, '$.offset')::BIGINT AS offset",
                             "NULL::STRING AS key", "value", "NULL::TIMESTAMP AS timestamp")
    columns = ["offset", "outcome", "event_id", "retry_count"]
    decodable = letters.join(exported.select("offset"), "offset", "left_semi").select(letters.columns)
    assert_same_rows(spark_rows(reprocess_dead_letters(again), columns), spark_rows(reprocess_dead_letters(decodable), columns))
