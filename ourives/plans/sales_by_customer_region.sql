-- uses: sales, customers
-- Net sales and buyers by the customer's registered state and city (DuckDB).
SELECT s.tenant, c.Estado, c.Cidade, CAST(count(DISTINCT s.Cod_Cliente) AS BIGINT) AS buyers,
       CAST(sum(s.Total_Liq) AS DECIMAL(30,3)) AS net
FROM sales s LEFT JOIN customers c ON c.tenant = s.tenant AND upper(c.Cod_Cliente) = upper(s.Cod_Cliente)
GROUP BY 1, 2, 3
