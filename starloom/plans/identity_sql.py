"""DuckDB reference SQL for the identity resolution queries."""

from starloom.plans.shop_sql import with_ctes


def _connected_components_sql(edges_sql: str) -> str:
    """Build SQL that propagates the minimum label along the edges ``(id1, id2)`` until convergence."""
    return f"""
    WITH RECURSIVE pairs AS ({edges_sql}),
    arcs AS MATERIALIZED (SELECT id1, id2 FROM pairs UNION SELECT id2, id1 FROM pairs),
    best(id, new_id) USING KEY (id) AS (
        SELECT DISTINCT id1, id1 FROM arcs WHERE id1 IS NOT NULL
        UNION ALL
        SELECT known.id, min(news.new_id)
        FROM best news JOIN arcs ON id1 = news.id JOIN recurring.best known ON known.id = id2
        WHERE news.new_id < known.new_id GROUP BY known.id)
    SELECT id, new_id FROM best"""


_NULLIFIED_ZERO_LINKS = (
    "SELECT nullif(id1, 0) AS id1, nullif(id2, 0) AS id2 FROM id_links"
)
_CLEAN_NAME = (
    "translate(lower(coalesce(full_name, '')), 'abcehkmoptxyuin', 'авсенкмортхууип')"
)

LINKED_IDS = _connected_components_sql(
    "FROM id_links WHERE origin <> 'users' OR id2 IS DISTINCT FROM 0"
)
ALL_IDS = _connected_components_sql(_NULLIFIED_ZERO_LINKS)

IDS_BEFORE_AND_AFTER_LINKS = f"""
    SELECT id, earlier.new_id AS old_id, later.new_id
    FROM ({ALL_IDS}) later
    LEFT JOIN ({_connected_components_sql(f"{_NULLIFIED_ZERO_LINKS} WHERE origin = 'users'")}) earlier USING (id)"""

MONTHLY_LISTENERS = f"""
    SELECT strftime(listen_time, '%Y-%m') AS year_month, count(*) AS plays,
        count(DISTINCT user_id) AS accounts, count(DISTINCT coalesce(new_id, user_id)) AS people
    FROM listening_logs LEFT JOIN ({ALL_IDS}) ON id = user_id
    WHERE user_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY ALL"""

LOOKALIKE_NAMES = f"""
    SELECT *, min(id) OVER (PARTITION BY clean_name) AS new_id
    FROM (SELECT src_order AS id, full_name AS name, {_CLEAN_NAME} AS clean_name
          FROM raw_customers)"""

_CUSTOMER_LINKS = f"""
    SELECT customer_id AS id1, unnest([
        if(contains(email, '@'), min(customer_id) OVER (PARTITION BY email), NULL),
        if(length(digits) >= 7, min(customer_id) OVER (PARTITION BY digits), NULL),
        if(folded <> '' AND city IS NOT NULL,
           min(customer_id) OVER (PARTITION BY folded, city), NULL)]) AS id2
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, {_CLEAN_NAME} AS folded
          FROM stg_customers)"""
CUSTOMER_IDENTITY_CLUSTERS = with_ctes(f"""
    SELECT id AS customer_id, new_id AS master_id,
        count(*) OVER (PARTITION BY new_id) AS cluster_size
    FROM ({_connected_components_sql(_CUSTOMER_LINKS)})""")

MERGED_CUSTOMER_SPEND = with_ctes(f"""
    SELECT min(customer_id) AS master_id, count(DISTINCT customer_id) AS accounts,
        count(order_id) AS order_count,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS total_spent
    FROM dim_customer LEFT JOIN fact_order USING (customer_id)
    WHERE customer_id <> 'UNKNOWN'
    GROUP BY {_CLEAN_NAME}, if(full_name IS NULL, customer_id, NULL)""")

DUPLICATE_PAIRS = with_ctes("""
    SELECT one.product_id AS id1, other.product_id AS id2, one.category
    FROM stg_products one JOIN stg_products other USING (product_name)
    WHERE one.category IS NOT DISTINCT FROM other.category AND id1 < id2""")

DUPLICATE_PRODUCT_SALES = with_ctes("""
    SELECT min(product_id) AS master_id, product_name, category,
        count(DISTINCT product_id) AS listings, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM stg_products LEFT JOIN fact_order USING (product_id)
    WHERE product_id <> 'UNKNOWN' GROUP BY ALL HAVING listings > 1""")
