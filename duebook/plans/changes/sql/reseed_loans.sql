-- uses: loan_legs
SELECT
    sublan_id AS object_id,
    printf('%012d', row_number() OVER (ORDER BY sublan_id)) AS stamp,
    'changed' AS activity,
    'sublan' AS object_type
FROM loan_legs
GROUP BY sublan_id
