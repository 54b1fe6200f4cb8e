-- Sorted distinct partitions per topic.
SELECT topic, list_sort(list(DISTINCT "partition")) AS partitions, count(DISTINCT "partition")::INTEGER AS partition_count
FROM event_messages GROUP BY topic
