-- uses: sales
-- Daily units of the products worth forecasting (DuckDB).
SELECT tenant, Cod_Prod, Data, CAST(sum(Qtd) AS BIGINT) AS Qtd
FROM (
    SELECT *, sum(Qtd) OVER p AS volume, count(DISTINCT Data) OVER p AS points
    FROM sales WHERE Data >= (SELECT max(Data) FROM sales) - INTERVAL 730 DAY
    WINDOW p AS (PARTITION BY tenant, Cod_Prod)
) s
JOIN (
    SELECT tenant, Cod_Prod AS product, rank() OVER (PARTITION BY tenant ORDER BY sum(Qtd) DESC) - 1 AS larger,
           count(*) OVER (PARTITION BY tenant) AS products
    FROM sales WHERE Data >= (SELECT max(Data) FROM sales) - INTERVAL 730 DAY GROUP BY 1, 2
) r USING (tenant)
WHERE Cod_Prod IS NOT DISTINCT FROM product AND volume >= 10 AND points >= 10 AND larger < 0.3 * products
GROUP BY 1, 2, 3
