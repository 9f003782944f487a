-- uses: sales
-- Monthly net per store beside the same month a year earlier (DuckDB).
WITH g AS (
    SELECT tenant, Empresa, CAST(year(Data) AS INTEGER) AS year, CAST(month(Data) AS INTEGER) AS month,
           CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net
    FROM sales GROUP BY 1, 2, 3, 4
)
SELECT a.tenant, a.Empresa, a.year, a.month, a.net, b.net AS net_prev,
       CASE WHEN b.net <> 0 THEN CAST(a.net AS DOUBLE) / CAST(b.net AS DOUBLE) - 1 END AS growth
FROM g a LEFT JOIN g b ON b.tenant = a.tenant AND b.Empresa IS NOT DISTINCT FROM a.Empresa
     AND b.year = a.year - 1 AND b.month = a.month
