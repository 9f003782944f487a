-- Products with a stock policy whose valued stock is below the ideal level (DuckDB).
WITH pol AS (
    SELECT tenant, upper(rtrim(cpros)) AS k, min(coalesce(qmins, 0)) AS minimum, max(qideal) AS ideal
    FROM stock_policies GROUP BY 1, 2
), oh AS (
    SELECT a.tenant, upper(rtrim(a.cpros)) AS k, sum(a.sqtds) AS on_hand
    FROM stock_balances a
    WHERE EXISTS (SELECT 1 FROM code_lists d WHERE d.tenant = a.tenant AND d.list_name = 'stock_group'
                  AND d.flag IN (1, 2) AND upper(rtrim(d.code)) = upper(rtrim(a.grupos)))
    GROUP BY 1, 2
)
SELECT p.tenant, p.k AS Cod_Prod, CAST(coalesce(o.on_hand, 0) AS DECIMAL(22,3)) AS on_hand,
       CAST(p.minimum AS DECIMAL(22,3)) AS minimum, CAST(p.ideal AS DECIMAL(22,3)) AS ideal,
       CAST(p.ideal - coalesce(o.on_hand, 0) AS DECIMAL(22,3)) AS shortfall
FROM pol p LEFT JOIN oh o ON o.tenant = p.tenant AND o.k = p.k
WHERE p.ideal IS NOT NULL AND coalesce(o.on_hand, 0) < p.ideal
