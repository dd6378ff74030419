-- Messages per topic partition.
SELECT topic || '-P' || "partition" AS label, topic, "partition", count(*)::BIGINT AS messages
FROM event_log GROUP BY topic, "partition"
