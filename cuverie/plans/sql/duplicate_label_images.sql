WITH pictures AS (
    SELECT url, image_bytes
    FROM label_images
    WHERE octet_length(image_bytes) > 0
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    url,
    min(url) OVER same AS keep_url,
    count(*) OVER same AS copies,
    CAST(octet_length(image_bytes) AS INTEGER) AS size_bytes
FROM pictures
WINDOW same AS (PARTITION BY image_bytes)
QUALIFY copies > 1
