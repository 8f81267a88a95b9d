WITH RECURSIVE blame AS (
    SELECT child.feed, child.id, arg_min(parent.feed, preference) AS parent_feed,
           arg_min(parent.id, preference) AS parent_id
    FROM (SELECT feed, id, unnest(parents) AS named, generate_subscripts(parents, 1) AS preference FROM lost_keys) child
    JOIN lost_keys parent ON parent.feed = named[1] AND parent.id = named[2]
    GROUP BY ALL
), traced AS (
    SELECT feed, id AS record_id, feed AS root_feed, id AS root_id, 0 AS depth
    FROM lost_keys ANTI JOIN blame USING (feed, id)
    UNION ALL
    SELECT blame.feed, blame.id, root_feed, root_id, depth + 1
    FROM blame JOIN traced ON traced.feed = parent_feed AND traced.record_id = parent_id
)
SELECT * FROM traced
