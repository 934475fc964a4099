WITH terms AS (
    SELECT app_id, rating,
        unnest(list_distinct(regexp_extract_all(lower(concat_ws(' ', title, review)), '\pL{4,}'))) AS term
    FROM (SELECT DISTINCT * FROM app_reviews)
), counts AS (
    SELECT
        app_id,
        term,
        count(*) FILTER (rating <= 2) AS bad_reviews,
        count(*) FILTER (rating >= 4) AS good_reviews,
        (bad_reviews + 1) / (good_reviews + 1) AS contrast
    FROM terms
    GROUP BY app_id, term
    HAVING bad_reviews >= 2
)
SELECT
    app_id,
    CAST(row_number() OVER (PARTITION BY app_id ORDER BY contrast DESC, bad_reviews DESC, term) AS INTEGER) AS place,
    term, bad_reviews, good_reviews, contrast
FROM counts
QUALIFY place <= 20
