SELECT feed, max(d.batch_id) AS batch_id, printf('RUN-%02d', max(d.batch_id)) AS run_id,
       count(DISTINCT d.batch_id) AS batch_count, count(*) FILTER (is_current) AS current_rows,
       coalesce(max(d.batch_id) = (SELECT max(batch_id) FROM raw_deliveries), false) AS is_aligned
FROM declared_feeds LEFT JOIN raw_deliveries d USING (feed)
GROUP BY feed
