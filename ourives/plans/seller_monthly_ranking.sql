-- uses: sales
-- Sellers ranked by net within tenant, store and month (DuckDB).
WITH g AS (
    SELECT tenant, Empresa, strftime(Data, '%Y-%m') AS month, Cod_Vend,
           CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net
    FROM sales WHERE Cod_Vend IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT tenant, Empresa, month, Cod_Vend, net,
       CAST(rank() OVER (PARTITION BY tenant, Empresa, month ORDER BY net DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY tenant, Empresa, month) AS INTEGER) AS sellers
FROM g
