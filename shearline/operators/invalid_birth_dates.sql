SELECT phone AS customer_id, upper(nome_t) AS name, data_nascimento AS raw_birth_date
FROM trimmed_signups
WHERE nascimento_t <> ''
  AND (NOT regexp_full_match(nascimento_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(nascimento_t, '%d/%m/%Y') IS NULL)
