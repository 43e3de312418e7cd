SELECT reference_date, insight, metrics_json, created_at, runs FROM (
    SELECT data_referencia AS reference_date, insight_gerado AS insight, metricas_json AS metrics_json, criado_em AS created_at,
           CAST(COUNT(*) OVER (PARTITION BY data_referencia) AS BIGINT) AS runs,
           row_number() OVER (PARTITION BY data_referencia ORDER BY criado_em DESC, insight_gerado NULLS LAST, metricas_json NULLS LAST) AS r
    FROM insight_log
) WHERE r = 1
