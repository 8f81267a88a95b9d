SELECT model, row_count AS view_rows,
       CASE WHEN model = 'fact_case_party_summary' THEN (SELECT count(*) FROM silver_case_parties)
            WHEN model = 'dim_case' OR model NOT LIKE 'dim%' THEN row_count END AS count_measure
FROM gold_build_all
WHERE model NOT LIKE '%consumer%'
