WITH layouts AS (
    SELECT f.feed, list_sort(list_distinct(list(batch_id))) AS batches,
           count(c.file_name) - count(batch_id) AS unnumbered_files
    FROM landing_files f LEFT JOIN landed_csv_files c ON c.file_name = f.file_name
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT batches FROM layouts GROUP BY batches
               ORDER BY count(*) DESC, len(batches) DESC, batches DESC LIMIT 1) AS expected
    FROM layouts
)
SELECT feed, batches, [batch FOR batch IN expected IF NOT list_contains(batches, batch)] AS missing_batches,
       [batch FOR batch IN batches IF NOT list_contains(expected, batch)] AS unexpected_batches,
       list_max(batches) AS latest_batch, unnumbered_files, batches = expected AND unnumbered_files = 0 AS is_consistent
FROM compared
