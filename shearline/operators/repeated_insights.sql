-- Similarity of each stored tip to the tips among the three newest rows logged before it.
, runs AS (
    SELECT row_number() OVER () AS run, data_referencia, criado_em, insight_gerado,
           list_distinct(regexp_extract_all(lower(insight_gerado), '[\p{L}\p{Nd}]+')) AS words
    FROM insight_log
)
, remembered AS (
    SELECT r.run, r.words, e.words AS earlier_words, e.insight_gerado AS earlier_insight,
           row_number() OVER (PARTITION BY r.run
                              ORDER BY e.data_referencia DESC NULLS LAST, e.criado_em DESC, e.insight_gerado NULLS LAST) AS place
    FROM runs r JOIN runs e ON e.criado_em < r.criado_em
)
, compared AS (
    SELECT run, max(CASE WHEN len(words) + len(earlier_words) = 0 THEN 0.0
                    ELSE CAST(len(list_intersect(words, earlier_words)) AS DOUBLE)
                         / len(list_distinct(list_concat(words, earlier_words))) END) AS similarity
    FROM remembered
    WHERE place <= 3 AND earlier_insight IS NOT NULL
    GROUP BY run
)
SELECT r.data_referencia AS reference_date, r.criado_em AS created_at, r.insight_gerado AS insight,
       CASE WHEN r.insight_gerado IS NOT NULL THEN c.similarity END AS similarity
FROM runs r LEFT JOIN compared c USING (run)
