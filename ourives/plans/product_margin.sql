-- uses: sales
-- Net, cost and margin per tenant and product (DuckDB).
SELECT tenant, Cod_Prod, CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net,
       CAST(sum(Custo) AS DECIMAL(30,3)) AS cost,
       CAST(sum(Total_Liq) - sum(Custo) AS DECIMAL(31,3)) AS margin,
       CASE WHEN sum(Total_Liq) <> 0 THEN CAST(sum(Total_Liq) - sum(Custo) AS DOUBLE) / CAST(sum(Total_Liq) AS DOUBLE) END AS margin_share
FROM sales GROUP BY 1, 2
