SELECT
    app_id, app_name, title, review,
    developer_response.body AS developer_response,
    rating,
    strftime(make_timestamp(epoch_us(posted_at)), '%d/%m/%Y') AS review_date
FROM app_reviews
