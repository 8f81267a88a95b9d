WITH RECURSIVE held AS (
    SELECT customer_id, unnest([1, 2, 3]) AS kind,
           unnest([regexp_replace(tax_id, '[^0-9]', '', 'g'), regexp_replace(phone, '[^0-9]', '', 'g'),
                   lower(trim(email, ' '))]) AS identifier
    FROM raw_customers
    WHERE recency = 1 AND NOT is_blank(customer_id)
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, identifier) AS b FROM held WHERE identifier <> ''
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT customer_id, customer_id AS origin FROM held WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id AND b > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
