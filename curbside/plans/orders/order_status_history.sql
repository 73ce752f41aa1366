WITH marked AS (
    SELECT *, op = 'D' AS is_deleted,
           (order_status, is_deleted) IS DISTINCT FROM lag((order_status, is_deleted))
               OVER (PARTITION BY order_id ORDER BY change_seq) AS is_first
    FROM (SELECT DISTINCT * FROM order_change)
),
numbered AS (
    SELECT *, (sum(is_first::INT) OVER (PARTITION BY order_id ORDER BY change_seq))::INT AS version_no
    FROM marked
)
SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to
FROM (
    SELECT order_id, version_no, order_status, is_deleted,
           min(change_seq) AS first_change_seq, count(*) AS changes_cnt,
           arg_min(changed_at, change_seq) AS valid_from
    FROM numbered
    GROUP BY ALL
)
