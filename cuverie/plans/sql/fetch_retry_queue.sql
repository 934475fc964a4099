WITH attempts AS (
    SELECT 'listing_pages' AS source, url, fetched_at, capture_id AS id, http_status, html IS NOT NULL AS answered
    FROM listing_pages
    UNION SELECT 'product_pages', url, fetched_at, capture_id, http_status, html IS NOT NULL FROM product_pages
    UNION SELECT 'explore_responses', url, fetched_at, response_id, http_status, body IS NOT NULL FROM explore_responses
    UNION SELECT 'vintage_details', url, fetched_at, fetch_id, http_status, body IS NOT NULL FROM vintage_details
), aged AS (
    SELECT
        *,
        http_status = 200 AND answered AS succeeded,
        row_number() OVER (PARTITION BY source, url ORDER BY fetched_at DESC, id DESC) AS age
    FROM attempts
)
SELECT
    source,
    url,
    coalesce(min(age) FILTER (succeeded) - 1, count(*)) AS failures,
    max(http_status) FILTER (age = 1) AS last_status,
    max(fetched_at) AS last_tried_at,
    max(fetched_at) FILTER (succeeded) AS last_success_at
FROM aged
GROUP BY source, url
HAVING failures > 0
