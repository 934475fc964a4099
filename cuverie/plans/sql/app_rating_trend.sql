WITH dated AS (
    SELECT DISTINCT *, CAST(date_trunc('month', make_timestamp(epoch_us(posted_at))) AS DATE) AS month_start
    FROM app_reviews
)
SELECT
    app_id,
    month_start,
    count(*) AS reviews,
    avg(rating) AS mean_rating,
    count(*) FILTER (rating <= 2) AS complaints,
    count(developer_response.body) AS answered,
    (
        SELECT avg(rating)
        FROM dated AS other
        WHERE other.app_id = dated.app_id AND date_diff('month', other.month_start, dated.month_start) BETWEEN 0 AND 2
    ) AS trailing_mean
FROM dated
GROUP BY app_id, month_start
