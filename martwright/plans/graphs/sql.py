"""DuckDB reference queries that define the expected basket and identity analysis results from the input tables."""

BASKETS = """
members AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, date_time) AS basket, item_id FROM user_order_log
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL AND item_id IS NOT NULL
),
items AS (SELECT item_id, count(*) AS baskets, count(*) OVER () AS item_count FROM members GROUP BY item_id),
pairs AS MATERIALIZED (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS basket_count
    FROM members a JOIN members b USING (basket) WHERE a.item_id <> b.item_id GROUP BY ALL
)"""

PAIR_RULES = f"""
WITH {BASKETS}
SELECT pairs.*, basket_count / a.baskets AS confidence_ab, basket_count / b.baskets AS confidence_ba,
    basket_count * (SELECT max(basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN items a ON a.item_id = item_a JOIN items b ON b.item_id = item_b
WHERE item_a < item_b AND basket_count >= 2
"""

BUNDLES = f"""
WITH RECURSIVE {BASKETS},
found AS (
    SELECT basket, [item_id] AS ids FROM members
    UNION ALL
    SELECT basket, list_append(ids, item_id) FROM found JOIN members USING (basket)
    WHERE item_id > ids[-1] AND len(ids) < 5 QUALIFY count(*) OVER (PARTITION BY ids, item_id) >= 5
)
SELECT array_to_string(ids, ',') AS item_ids, len(ids)::INT AS set_size, count(*) AS basket_count
FROM found WHERE len(ids) > 1 GROUP BY ids
"""

ITEM_PAGERANK = f"""
WITH RECURSIVE {BASKETS},
shares AS MATERIALIZED (SELECT *, basket_count / sum(basket_count) OVER (PARTITION BY item_a) AS share FROM pairs),
nodes AS MATERIALIZED (
    SELECT item_id, item_count, count(item_b) AS neighbours FROM items LEFT JOIN pairs ON item_a = item_id GROUP BY ALL
),
scores AS (
    SELECT 0 AS iteration, item_id, neighbours, 1 / item_count AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, item_id, nodes.neighbours,
        (0.15 + 0.85 * sum(if(nodes.neighbours = 0, score, 0)) OVER ()) / item_count + 0.85 * coalesce(received, 0)
    FROM scores JOIN nodes USING (item_id)
    LEFT JOIN (
        SELECT item_b AS item_id, sum(score * share) AS received
        FROM scores JOIN shares ON item_a = item_id GROUP BY item_b
    ) USING (item_id)
    WHERE iteration < 20
)
SELECT item_id, neighbours, score FROM scores WHERE iteration = 20
"""

IDENTITY_GROUPS = """
WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(first_name, ' ')), '') AS given,
        nullif(lower(trim(last_name, ' ')), '') AS family, city_id
    FROM user_order_log WHERE customer_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS member, b.customer_id AS linked
    FROM claims a JOIN claims b USING (given, family, city_id)
),
reached AS (
    SELECT customer_id, customer_id AS member FROM claims
    UNION
    SELECT customer_id, linked FROM reached JOIN links USING (member)
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""
