WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest([
        'e' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'p' || regexp_replace(phone, '[^0-9]', '', 'g')
    ]) AS contact
    FROM customers
),
links AS (
    SELECT x.customer_id AS a, y.customer_id AS b FROM contacts x JOIN contacts y USING (contact)
    WHERE length(contact) > 1 AND x.customer_id != y.customer_id
),
reach(a, b) AS (
    SELECT a, a FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
