, documents AS (
    SELECT data_referencia, criado_em,
           CASE WHEN json_valid(metricas_json) AND json_type(metricas_json) = 'OBJECT' THEN metricas_json END AS doc
    FROM insight_log
),
texts AS (
    SELECT data_referencia, criado_em,
           regexp_replace(json_extract_string(doc, '$.ticket_medio'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS ticket,
           regexp_replace(json_extract_string(doc, '$.periodos.Ontem.valor'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS y_valor,
           json_extract_string(doc, '$.periodos.Ontem.qtd') AS y_qtd,
           regexp_replace(json_extract_string(doc, '$.periodos."Semana Atual".valor'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS w_valor,
           json_extract_string(doc, '$.periodos."Semana Atual".qtd') AS w_qtd,
           regexp_replace(json_extract_string(doc, '$.periodos."Mês Atual".valor'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS m_valor,
           json_extract_string(doc, '$.periodos."Mês Atual".qtd') AS m_qtd
    FROM documents
)
SELECT data_referencia AS reference_date, criado_em AS created_at,
       CASE WHEN regexp_full_match(ticket, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(ticket AS DECIMAL(10,2)) END AS avg_ticket,
       CASE WHEN regexp_full_match(y_valor, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(y_valor AS DECIMAL(10,2)) END AS yesterday_revenue,
       TRY_CAST(y_qtd AS BIGINT) AS yesterday_sales,
       CASE WHEN regexp_full_match(w_valor, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(w_valor AS DECIMAL(10,2)) END AS week_revenue,
       TRY_CAST(w_qtd AS BIGINT) AS week_sales,
       CASE WHEN regexp_full_match(m_valor, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(m_valor AS DECIMAL(10,2)) END AS month_revenue,
       TRY_CAST(m_qtd AS BIGINT) AS month_sales
FROM texts
