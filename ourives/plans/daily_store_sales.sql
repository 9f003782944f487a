-- uses: sales
-- Daily totals per tenant and store over the sales dataset (DuckDB).
SELECT tenant, Empresa, Data, CAST(sum(Qtd) AS BIGINT) AS qty,
       CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net, CAST(sum(Custo) AS DECIMAL(30,3)) AS cost,
       CAST(sum(Total_Bruto) AS DECIMAL(30,3)) AS gross,
       CAST(count(DISTINCT (Operacao, No_Oper)) AS BIGINT) AS operations,
       CAST(count(DISTINCT ID_Venda) AS BIGINT) AS customer_days
FROM sales GROUP BY tenant, Empresa, Data
