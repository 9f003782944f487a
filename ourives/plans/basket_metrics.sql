-- uses: sales
-- Monthly operations, items and average ticket per tenant and store (DuckDB).
SELECT tenant, Empresa, strftime(Data, '%Y-%m') AS month,
       CAST(count(DISTINCT (Operacao, No_Oper)) AS BIGINT) AS operations,
       CAST(sum(Qtd) AS BIGINT) AS items, CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net,
       CAST(sum(Total_Liq) AS DOUBLE) / count(DISTINCT (Operacao, No_Oper)) AS avg_ticket,
       CAST(sum(Qtd) AS DOUBLE) / count(DISTINCT (Operacao, No_Oper)) AS items_per_operation
FROM sales GROUP BY 1, 2, 3
