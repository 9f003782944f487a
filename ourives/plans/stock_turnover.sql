-- uses: sales
-- Units sold in the last 365 days against valued stock on hand, as of today (DuckDB).
WITH sold AS (
    SELECT tenant, upper(Cod_Prod) AS k, sum(Qtd) AS sold_365 FROM sales
    WHERE Data BETWEEN current_date - 365 AND current_date AND Cod_Prod IS NOT NULL
    GROUP BY 1, 2
), oh AS (
    SELECT a.tenant, upper(rtrim(a.cpros)) AS k, sum(a.sqtds) AS on_hand
    FROM stock_balances a
    WHERE EXISTS (SELECT 1 FROM code_lists d WHERE d.tenant = a.tenant AND d.list_name = 'stock_group'
                  AND d.flag IN (1, 2) AND upper(rtrim(d.code)) = upper(rtrim(a.grupos)))
    GROUP BY 1, 2
), j AS (
    SELECT coalesce(o.tenant, s.tenant) AS tenant, coalesce(o.k, s.k) AS Cod_Prod,
           o.on_hand, CAST(coalesce(s.sold_365, 0) AS BIGINT) AS sold_365
    FROM oh o FULL JOIN sold s ON s.tenant = o.tenant AND s.k = o.k
)
SELECT tenant, Cod_Prod, CAST(on_hand AS DECIMAL(22,3)) AS on_hand, sold_365,
       CASE WHEN on_hand > 0 THEN CAST(sold_365 AS DOUBLE) / CAST(on_hand AS DOUBLE) END AS turnover,
       CASE WHEN sold_365 > 0 THEN CAST(on_hand AS DOUBLE) * 365 / CAST(sold_365 AS DOUBLE) END AS days_of_cover
FROM j
