-- uses: sales
-- Discounts per tenant and seller as a share of gross sales (DuckDB).
SELECT tenant, Cod_Vend, CAST(sum(Total_Bruto) AS DECIMAL(30,3)) AS gross,
       CAST(sum(Desconto) AS DECIMAL(30,3)) AS discount,
       CAST(sum(Desconto_validado) AS DECIMAL(35,4)) AS validated,
       CASE WHEN sum(Total_Bruto) <> 0 THEN CAST(sum(Desconto) AS DOUBLE) / CAST(sum(Total_Bruto) AS DOUBLE) END AS share
FROM sales GROUP BY 1, 2
