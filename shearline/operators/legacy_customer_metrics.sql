, legacy_customers_clean AS (
    SELECT
        CASE WHEN regexp_full_match(id_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(id_t AS DECIMAL(38,0)) AS BIGINT) END AS customer_id,
        upper(nome_t) AS name,
        CASE WHEN regexp_full_match(nasc_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(nasc_t, '%d/%m/%Y') AS DATE) END AS birth_date,
        upper(bairro_t) AS neighborhood, upper(cidade_t) AS city, upper(sexo_t) AS sex
    FROM (SELECT regexp_replace("ID", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS id_t,
                 regexp_replace("Nome", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS nome_t,
                 regexp_replace("Data_Nascimento", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS nasc_t,
                 regexp_replace("Bairro", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS bairro_t,
                 regexp_replace("Cidade", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS cidade_t,
                 regexp_replace("Sexo", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS sexo_t
          FROM legacy_customers)
),
legacy_sales_clean AS (
    SELECT
        CASE WHEN regexp_full_match(id_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(id_t AS DECIMAL(38,0)) AS BIGINT) END AS sale_id,
        CASE WHEN regexp_full_match(cli_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(cli_t AS DECIMAL(38,0)) AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match(data_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(data_t, '%d/%m/%Y') AS DATE) END AS sold_on,
        lower(tipo_t) AS service,
        COALESCE(CASE WHEN regexp_full_match(valor_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(valor_t AS DECIMAL(10,2)) END,
                 CAST(0 AS DECIMAL(10,2))) AS revenue
    FROM (SELECT regexp_replace("ID", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS id_t,
                 regexp_replace("ID_Cliente", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS cli_t,
                 regexp_replace("Data_Venda", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS data_t,
                 regexp_replace("Tipo_Venda", '^\p{Zs}+|\p{Zs}+$', '', 'g') AS tipo_t,
                 regexp_replace(replace("Valor", ',', '.'), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS valor_t
          FROM legacy_sales)
)
SELECT c.customer_id, c.name, c.neighborhood, CAST(COUNT(s.customer_id) AS BIGINT) AS visits,
       CAST(SUM(s.revenue) AS DECIMAL(38,2)) AS lifetime_value, MAX(s.sold_on) AS last_sale,
       CAST(DATE '{as_of}' - MAX(s.sold_on) AS BIGINT) AS days_since_last_sale,
       CAST(year(DATE '{as_of}') - year(c.birth_date) AS BIGINT) AS age
FROM legacy_customers_clean c LEFT JOIN legacy_sales_clean s ON c.customer_id = s.customer_id
GROUP BY c.customer_id, c.name, c.neighborhood, c.birth_date
