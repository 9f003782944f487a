-- One rate per tenant currency: newest date, largest value there, number of values (DuckDB).
WITH q AS (
    SELECT tenant, upper(rtrim(cmoes)) AS k, rtrim(cmoes) AS cmoes, datas, valos,
           rank() OVER (PARTITION BY tenant, upper(rtrim(cmoes)) ORDER BY datas DESC) AS rk
    FROM fx_quotes
    WHERE datas IS NOT NULL AND cmoes IS NOT NULL
)
SELECT tenant, max(cmoes) AS cmoes, max(datas) AS datas, max(valos) AS valos,
       CAST(count(DISTINCT valos) AS BIGINT) AS quotes
FROM q WHERE rk = 1
GROUP BY tenant, k
