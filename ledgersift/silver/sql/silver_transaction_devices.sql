SELECT trim(device_id, ' ') AS device_id, transaction_id, lower(trim(device_type, ' ')) AS device_type,
       trim(ip, ' ') AS ip, upper(trim(geo_country, ' ')) AS geo_country
FROM (
    SELECT * FROM raw_transaction_devices WHERE recency = 1
    QUALIFY count(*) OVER (PARTITION BY trim(device_id, ' ')) = 1
) d
SEMI JOIN silver_transactions USING (transaction_id)
WHERE NOT is_blank(d.device_id) AND NOT is_blank(d.device_type)
