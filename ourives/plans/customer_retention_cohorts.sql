-- uses: sales
-- Customers by month of first purchase, and how many buy in each later month (DuckDB).
WITH purchase AS (
    SELECT tenant, Cod_Cliente, Data, min(Data) OVER (PARTITION BY tenant, Cod_Cliente) AS since
    FROM sales WHERE Cod_Cliente <> '000000000'
), cohort AS (
    SELECT tenant, strftime(since, '%Y-%m') AS cohort, count(DISTINCT Cod_Cliente) AS customers FROM purchase GROUP BY ALL
)
SELECT p.tenant, c.cohort, date_diff('month', since, Data)::INT AS months_since, any_value(c.customers) AS customers, count(DISTINCT Cod_Cliente) AS buyers,
       buyers / any_value(c.customers) AS retention
FROM purchase p JOIN cohort c ON c.tenant = p.tenant AND c.cohort = strftime(p.since, '%Y-%m')
GROUP BY p.tenant, c.cohort, months_since
