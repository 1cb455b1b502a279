SELECT * FROM (
    SELECT as_text(r.order_id) AS order_id,
           as_text(r.review_id) AS review_id,
           as_whole_number(r.review_score) AS review_score,
           as_text(r.review_comment_title) AS review_comment_title,
           as_text(r.review_comment_message) AS review_comment_message,
           as_text(r.review_creation_date) AS review_creation_date,
           as_text(r.review_answer_timestamp) AS review_answer_timestamp
    FROM raw_reviews r
    QUALIFY row_number() OVER (PARTITION BY as_text(r.order_id) ORDER BY row_no DESC) = 1
)
WHERE review_score IS NOT NULL
