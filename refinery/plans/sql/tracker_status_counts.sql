-- Rows and distinct event texts per status and load date.
SELECT status, p_ingestdate, count(*)::BIGINT AS rows, count(DISTINCT value)::BIGINT AS values
FROM tracker_bronze GROUP BY ALL
