-- The sign-up sheet without people whose latest sale is over 730 days old.
, ids AS (
    SELECT DISTINCT phone_id, CASE WHEN regexp_full_match(phone_id, '55[0-9]{10,11}') THEN phone_id[3:] ELSE phone_id END AS number
    FROM (
        SELECT customer_id AS phone_id FROM clean_customers
        UNION ALL SELECT referrer_id FROM clean_customers
        UNION ALL SELECT customer_id FROM parsed_sales
    ) WHERE phone_id <> ''
),
people AS (
    SELECT phone_id, CASE
        WHEN length(phone_id) IN (8, 9) AND 1 = (SELECT COUNT(DISTINCT o.number) FROM ids o WHERE length(o.number) IN (10, 11) AND o.number[3:] = ids.phone_id)
        THEN (SELECT MIN(o.number) FROM ids o WHERE length(o.number) IN (10, 11) AND o.number[3:] = ids.phone_id)
        ELSE number END AS person_id
    FROM ids
),
gone AS (
    SELECT phone_id FROM people WHERE person_id IN (
        SELECT person_id FROM people JOIN parsed_sales ON customer_id = phone_id
        GROUP BY person_id HAVING date_diff('day', CAST(MAX(sold_at) AS DATE), DATE '{as_of}') > 730
    )
)
SELECT data_hora, nome, telefone, data_nascimento, bairro, indicacao,
       CASE WHEN regexp_replace(tel_indicacao, '[^0-9]', '', 'g') IN (SELECT phone_id FROM gone) THEN NULL ELSE tel_indicacao END AS tel_indicacao
FROM signups
WHERE telefone IS NULL OR regexp_replace(telefone, '[^0-9]', '', 'g') NOT IN (SELECT phone_id FROM gone)
