SELECT 'signups' AS table_name, 'data_hora' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE data_hora IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE data_hora IS NOT NULL AND (false)) AS BIGINT) AS invalid
FROM signups
UNION ALL
SELECT 'signups' AS table_name, 'nome' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE nome IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE nome IS NOT NULL AND (regexp_replace(nome, '^\p{Zs}+|\p{Zs}+$', '', 'g') = '')) AS BIGINT) AS invalid
FROM signups
UNION ALL
SELECT 'signups' AS table_name, 'telefone' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE telefone IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE telefone IS NOT NULL AND NOT regexp_matches(telefone, '[0-9]')) AS BIGINT) AS invalid
FROM signups
UNION ALL
SELECT 'signups' AS table_name, 'data_nascimento' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE data_nascimento IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE data_nascimento IS NOT NULL AND (NOT (regexp_full_match(regexp_replace(data_nascimento, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(regexp_replace(data_nascimento, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '%d/%m/%Y') IS NOT NULL))) AS BIGINT) AS invalid
FROM signups
UNION ALL
SELECT 'signups' AS table_name, 'bairro' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE bairro IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE bairro IS NOT NULL AND (regexp_replace(bairro, '^\p{Zs}+|\p{Zs}+$', '', 'g') = '')) AS BIGINT) AS invalid
FROM signups
UNION ALL
SELECT 'signups' AS table_name, 'indicacao' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE indicacao IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE indicacao IS NOT NULL AND (regexp_replace(indicacao, '^\p{Zs}+|\p{Zs}+$', '', 'g') = '')) AS BIGINT) AS invalid
FROM signups
UNION ALL
SELECT 'signups' AS table_name, 'tel_indicacao' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE tel_indicacao IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE tel_indicacao IS NOT NULL AND NOT regexp_matches(tel_indicacao, '[0-9]')) AS BIGINT) AS invalid
FROM signups
UNION ALL
SELECT 'visits' AS table_name, 'data_hora' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE data_hora IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE data_hora IS NOT NULL AND (NOT (regexp_full_match(regexp_replace(data_hora, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AND try_strptime(regexp_replace(data_hora, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '%d/%m/%Y %H:%M:%S') IS NOT NULL))) AS BIGINT) AS invalid
FROM visits
UNION ALL
SELECT 'visits' AS table_name, 'servico' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE servico IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE servico IS NOT NULL AND (regexp_replace(servico, '^\p{Zs}+|\p{Zs}+$', '', 'g') = '')) AS BIGINT) AS invalid
FROM visits
UNION ALL
SELECT 'visits' AS table_name, 'telefone' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE telefone IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE telefone IS NOT NULL AND NOT regexp_matches(telefone, '[0-9]')) AS BIGINT) AS invalid
FROM visits
UNION ALL
SELECT 'price_list' AS table_name, 'servico' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE servico IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE servico IS NOT NULL AND (regexp_replace(servico, '^\p{Zs}+|\p{Zs}+$', '', 'g') = '')) AS BIGINT) AS invalid
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'data_criacao' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE data_criacao IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE data_criacao IS NOT NULL AND (NOT (regexp_full_match(regexp_replace(data_criacao, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(regexp_replace(data_criacao, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '%d/%m/%Y') IS NOT NULL))) AS BIGINT) AS invalid
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'valor' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE valor IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE valor IS NOT NULL AND (NOT (regexp_full_match(regexp_replace(replace(valor, ',', '.'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(regexp_replace(replace(valor, ',', '.'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(10,2)) IS NOT NULL))) AS BIGINT) AS invalid
FROM price_list
UNION ALL
SELECT 'monthly_goals' AS table_name, 'mes' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE mes IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE mes IS NOT NULL AND (NOT (regexp_full_match(regexp_replace(mes, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(TRY_CAST(regexp_replace(mes, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL))) AS BIGINT) AS invalid
FROM monthly_goals
UNION ALL
SELECT 'monthly_goals' AS table_name, 'ano' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE ano IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE ano IS NOT NULL AND (NOT (regexp_full_match(regexp_replace(ano, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(TRY_CAST(regexp_replace(ano, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL))) AS BIGINT) AS invalid
FROM monthly_goals
UNION ALL
SELECT 'monthly_goals' AS table_name, 'meta' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE meta IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE meta IS NOT NULL AND (NOT (regexp_full_match(regexp_replace(meta, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(regexp_replace(meta, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS DECIMAL(10,2)) IS NOT NULL))) AS BIGINT) AS invalid
FROM monthly_goals
