-- Messages, share of all messages and mean arrival rate per topic of the log.
WITH span AS (SELECT count(*) AS n, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS s FROM event_log)
SELECT topic, split_part(topic, '.', -1) AS label, count(*)::BIGINT AS messages,
       (count(*) * 100.0 / (SELECT n FROM span))::DOUBLE AS share,
       CASE WHEN (SELECT s FROM span) > 0 THEN count(*) / (SELECT s FROM span) END::DOUBLE AS rate
FROM event_log GROUP BY topic
