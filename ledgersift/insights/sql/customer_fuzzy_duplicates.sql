-- DuckDB counts edits in bytes, so the characters of each pair are first renamed to single bytes.
WITH people AS (
    SELECT customer_id, read_date(dob) AS born,
           regexp_extract_all(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '(?s).') AS letters
    FROM raw_customers
    WHERE is_candidate AND NOT is_blank(first_name) AND NOT is_blank(last_name)
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           a.letters AS letters_a, b.letters AS letters_b, list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM people a JOIN people b ON a.born = b.born AND a.customer_id < b.customer_id
)
SELECT customer_id_a, customer_id_b,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], ''))::INTEGER
           AS name_distance
FROM pairs
WHERE name_distance <= 2
