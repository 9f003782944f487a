-- uses: sales
-- Daily net per store with month- and year-to-date totals (DuckDB).
WITH d AS (
    SELECT tenant, Empresa, Data, CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net FROM sales GROUP BY 1, 2, 3
)
SELECT tenant, Empresa, Data, net,
       CAST(sum(net) OVER (PARTITION BY tenant, Empresa, year(Data), month(Data) ORDER BY Data
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3)) AS mtd,
       CAST(sum(net) OVER (PARTITION BY tenant, Empresa, year(Data) ORDER BY Data
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3)) AS ytd
FROM d
