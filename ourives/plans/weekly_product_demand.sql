-- uses: sales
-- Units, net and operations per tenant, store, product and Monday-start week (DuckDB).
SELECT tenant, Empresa, Cod_Prod, CAST(date_trunc('week', Data) AS DATE) AS week_start,
       CAST(sum(Qtd) AS BIGINT) AS qty, CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net,
       CAST(count(DISTINCT (Operacao, No_Oper)) AS BIGINT) AS operations
FROM sales GROUP BY 1, 2, 3, 4
