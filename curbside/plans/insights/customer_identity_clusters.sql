WITH RECURSIVE live AS (FROM fleet_customer WHERE is_deleted IS NOT TRUE),
contacts AS (
    SELECT customer_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM live WHERE contact <> ''
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM live WHERE length(contact) >= 7
),
personal AS (FROM contacts QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20),
links AS (
    SELECT one.customer_id AS member, other.customer_id AS neighbour
    FROM personal one JOIN personal other USING (kind, contact)
),
reached AS (
    SELECT customer_id, customer_id AS member FROM live
    UNION
    SELECT customer_id, neighbour FROM reached JOIN links USING (member)
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
