SELECT feed, column_name, count(*) AS row_count, count(*) FILTER (is_blank(cell)) AS blank_rows,
       max(length(cell))::INTEGER AS max_length, count(DISTINCT cell) AS distinct_values
FROM raw_cells
WHERE is_current
GROUP BY ALL
