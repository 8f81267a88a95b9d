SELECT feed, code, name, detail,
       CASE WHEN feed = 'currencies' THEN read_int(detail) END AS decimals,
       CASE WHEN feed = 'date_dim' THEN read_compact_date(code) END AS date_id,
       CASE WHEN feed = 'date_dim' THEN read_int(l.year) END AS year,
       CASE WHEN feed = 'date_dim' THEN read_int(l.month) END AS month,
       CASE WHEN feed = 'date_dim' THEN read_int(l.quarter) END AS quarter,
       CASE WHEN feed = 'date_dim' THEN read_boolean(l.is_weekend) END AS is_weekend
FROM current_lookups l
QUALIFY count(*) OVER (PARTITION BY feed, code) = 1 AND NOT is_blank(code)
    AND NOT (feed = 'currencies' AND unreadable_int(detail))
    AND NOT (feed = 'date_dim' AND (unreadable_compact_date(code) OR unreadable_int(l.year) OR unreadable_int(l.month)
                                    OR unreadable_int(l.quarter) OR unreadable_boolean(l.is_weekend)))
