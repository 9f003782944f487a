-- Transfers between stores: every giver and taker of a product whose stretches of the two lines overlap (DuckDB).
WITH amounts AS (
    SELECT a.tenant, upper(rtrim(a.cpros)) AS product, upper(rtrim(a.emps)) AS store, a.sqtds AS amount
    FROM stock_balances a
    WHERE EXISTS (SELECT 1 FROM code_lists d WHERE d.tenant = a.tenant AND d.list_name = 'stock_group'
                  AND d.flag IN (1, 2) AND upper(rtrim(d.code)) = upper(rtrim(a.grupos)))
    UNION ALL
    SELECT m.tenant, upper(rtrim(m.cpros)), upper(rtrim(m.emps)), -m.qtds
    FROM movement_lines m
    WHERE m.tipoops < 90
      AND CAST(m.datas AS DATE) > (SELECT CAST(max(datas) AS DATE) FROM movement_lines) - 90
      AND EXISTS (SELECT 1 FROM major_groups g WHERE g.tenant = m.tenant AND g.relgers <> 2
                  AND upper(rtrim(g.codigos)) = upper(rtrim(m.ggrus)))
), balance AS (
    SELECT tenant, product, store, sum(amount) AS balance FROM amounts GROUP BY ALL
), line AS (
    SELECT *, sum(abs(balance)) OVER (PARTITION BY tenant, product, balance > 0 ORDER BY abs(balance) DESC, store
                                      ROWS UNBOUNDED PRECEDING) AS upto
    FROM balance WHERE balance <> 0
)
SELECT g.tenant, g.product AS Cod_Prod, g.store AS from_store, t.store AS to_store,
       CAST(least(g.upto, t.upto) - greatest(g.upto - g.balance, t.upto + t.balance) AS DECIMAL(22,3)) AS quantity
FROM line g JOIN line t ON t.tenant = g.tenant AND t.product = g.product AND g.balance > 0 AND t.balance < 0
WHERE least(g.upto, t.upto) > greatest(g.upto - g.balance, t.upto + t.balance)
