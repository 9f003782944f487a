-- uses: sales
-- Sales and discounts per tenant and sales event (DuckDB).
SELECT tenant, Evento, Desc_Evento, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net, CAST(sum(Total_Bruto) AS DECIMAL(30,3)) AS gross,
       CAST(sum(Desconto) AS DECIMAL(30,3)) AS discount,
       CASE WHEN sum(Total_Bruto) <> 0 THEN CAST(sum(Desconto) AS DOUBLE) / CAST(sum(Total_Bruto) AS DOUBLE) END AS discount_share
FROM sales GROUP BY 1, 2, 3
