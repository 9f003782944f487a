-- Inactive product rows that still have positive valued stock (DuckDB).
WITH oh AS (
    SELECT a.tenant, upper(rtrim(a.cpros)) AS k, sum(a.sqtds) AS on_hand
    FROM stock_balances a
    WHERE EXISTS (SELECT 1 FROM code_lists d WHERE d.tenant = a.tenant AND d.list_name = 'stock_group'
                  AND d.flag IN (1, 2) AND upper(rtrim(d.code)) = upper(rtrim(a.grupos)))
    GROUP BY 1, 2
)
SELECT p.tenant, rtrim(p.cpros) AS Cod_Prod, rtrim(p.dpros) AS Desc_Produto, p.situas,
       CAST(o.on_hand AS DECIMAL(22,3)) AS on_hand
FROM products p JOIN oh o ON o.tenant = p.tenant AND o.k = upper(rtrim(p.cpros))
WHERE (p.situas IS NULL OR p.situas <> 1) AND o.on_hand > 0
