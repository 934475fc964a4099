WITH newest AS (
    SELECT *
    FROM rating_pages
    WHERE reviews IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vintage_ref, vintage_year, page_no
        ORDER BY fetched_at DESC, fetch_id DESC) = 1
), unbroken AS (
    SELECT *
    FROM newest
    WHERE page_no >= 1 AND len(reviews) > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY vintage_ref, vintage_year ORDER BY page_no)
), listed AS (
    SELECT *, CAST(generate_subscripts(reviews, 1) AS INTEGER) AS position, unnest(reviews) AS review FROM unbroken
)
SELECT vintage_ref, vintage_year, page_no, position, review.rating, review.note, review.created_at
FROM listed
