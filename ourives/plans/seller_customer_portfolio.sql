-- uses: sales, customers
-- Portfolio size, active and recent customers per assigned seller, as of today (DuckDB).
WITH recent AS (
    SELECT DISTINCT tenant, upper(Cod_Cliente) AS k FROM sales
    WHERE Data BETWEEN current_date - 365 AND current_date AND Cod_Cliente IS NOT NULL
)
SELECT c.tenant, c.Cod_Vend AS seller, max(c.Consultora) AS seller_name,
       CAST(count(DISTINCT c.Cod_Cliente) AS BIGINT) AS customers,
       CAST(count(DISTINCT CASE WHEN c.Status = 'Ativo' THEN c.Cod_Cliente END) AS BIGINT) AS active,
       CAST(count(DISTINCT CASE WHEN r.k IS NOT NULL THEN c.Cod_Cliente END) AS BIGINT) AS recent
FROM customers c LEFT JOIN recent r ON r.tenant = c.tenant AND r.k = upper(c.Cod_Cliente)
GROUP BY 1, 2
