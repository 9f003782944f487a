-- uses: sales
-- Baskets (identified customer-days) holding both products of a pair (DuckDB).
WITH items AS (
    SELECT DISTINCT tenant, ID_Venda AS basket, Cod_Prod AS p FROM sales
    WHERE Cod_Cliente IS NOT NULL AND Cod_Cliente <> '000000000' AND Cod_Prod IS NOT NULL
)
SELECT a.tenant, a.p AS product_a, b.p AS product_b, CAST(count(*) AS BIGINT) AS baskets
FROM items a JOIN items b ON a.tenant = b.tenant AND a.basket = b.basket AND a.p < b.p
GROUP BY 1, 2, 3 HAVING count(*) >= 2
