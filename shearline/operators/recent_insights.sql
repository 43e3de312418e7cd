SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY data_referencia DESC, criado_em DESC, insight_gerado NULLS LAST) AS INTEGER) AS rank,
           data_referencia AS reference_date, insight_gerado AS insight
    FROM insight_log
) WHERE rank <= 3
