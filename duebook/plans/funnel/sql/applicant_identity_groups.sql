-- uses: contacts
WITH RECURSIVE members AS (SELECT *, object_type || ':' || object_id AS member FROM contacts),
held AS (
    SELECT
        member,
        unnest([
            'phone ' || if(is_valid, mobile_number[-10:], NULL),
            'email ' || lower(trim(a[object_type || '/*/personal_email'].filled, ' ')),
            'tax ' || lower(trim(a[object_type || '/*/pan_card'].filled, ' '))
        ]) AS identifier
    FROM members
),
links AS MATERIALIZED (
    SELECT member AS here, identifier AS there FROM held WHERE identifier IS NOT NULL
    UNION ALL
    SELECT identifier, member FROM held WHERE identifier IS NOT NULL
),
reach(member, node) AS (
    SELECT member, member FROM members
    UNION
    SELECT member, there FROM reach JOIN links ON here = node
)
SELECT object_type, object_id, min(node) AS group_id, count(*) AS group_size
FROM members JOIN reach USING (member)
WHERE node IN (SELECT member FROM members)
GROUP BY ALL
