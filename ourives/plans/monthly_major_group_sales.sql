-- uses: sales
-- Monthly quantity, net and margin per tenant and major group (DuckDB).
SELECT tenant, strftime(Data, '%Y-%m') AS month, Grande_Grupo, CAST(sum(Qtd) AS BIGINT) AS qty,
       CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net, CAST(sum(Custo) AS DECIMAL(30,3)) AS cost,
       CAST(sum(Total_Liq) - sum(Custo) AS DECIMAL(31,3)) AS margin
FROM sales GROUP BY 1, 2, 3
