SELECT
    website,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS attempts,
    count(*) FILTER (http_status = 200 AND html IS NOT NULL) AS usable,
    count(*) FILTER (http_status IN (403, 429)) AS throttled,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    attempts - usable - throttled - unanswered AS other_failures
FROM (SELECT DISTINCT * FROM product_pages)
GROUP BY website, hour_start
