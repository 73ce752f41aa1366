WITH versions AS (
    SELECT * EXCLUDE (is_deleted) FROM review
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at) FROM review_change WHERE op <> 'D'
),
latest AS (
    SELECT * EXCLUDE (change_seq) FROM versions
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY change_seq DESC NULLS LAST) = 1
),
flags AS (
    SELECT review_id, arg_max(op = 'D', change_seq) AS is_deleted, max(change_seq) AS last_change_seq
    FROM review_change GROUP BY review_id
    UNION ALL
    SELECT review_id, is_deleted, NULL FROM review ANTI JOIN review_change USING (review_id)
)
SELECT review_id, latest.* EXCLUDE (review_id), is_deleted, last_change_seq
FROM flags LEFT JOIN latest USING (review_id)
