-- uses: sales, customers
-- Active identified customers without a purchase in the last 365 days (DuckDB).
WITH s AS (
    SELECT tenant, Cod_Cliente, max(Data) AS last_date, CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net
    FROM sales WHERE Cod_Cliente IS NOT NULL AND Cod_Cliente <> '000000000' GROUP BY 1, 2
), a AS (
    SELECT tenant, upper(Cod_Cliente) AS k, max((Nome, Email)) AS who
    FROM customers WHERE Status = 'Ativo' AND Cod_Cliente IS NOT NULL GROUP BY 1, 2
)
SELECT s.tenant, s.Cod_Cliente, a.who[1] AS Nome, a.who[2] AS Email, s.last_date,
       CAST(current_date - s.last_date AS INTEGER) AS days_since, s.net
FROM s JOIN a ON a.tenant = s.tenant AND a.k = upper(s.Cod_Cliente)
WHERE s.last_date < current_date - 365
