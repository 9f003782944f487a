-- Stock on hand per account and product, at cost and at sale price (DuckDB).
WITH newest AS (
    SELECT tenant, upper(rtrim(cmoes)) AS currency, max(datas) AS quoted FROM fx_quotes GROUP BY ALL
), product_value AS (
    -- a product appears once for each rate that ties for its currency's newest day
    SELECT p.tenant, upper(rtrim(p.cpros)) AS product, p.pcuss, p.pvens,
           p.custofs * coalesce(q.valos, 1) AS unit_cost, p.pvens * coalesce(q.valos, 1) AS unit_price
    FROM products p LEFT JOIN (
        SELECT DISTINCT tenant, currency, valos
        FROM newest JOIN fx_quotes USING (tenant) WHERE upper(rtrim(cmoes)) = currency AND datas = quoted
    ) q ON q.tenant = p.tenant AND q.currency = upper(rtrim(p.moecusfs))
), counted AS (
    SELECT s.tenant, rtrim(s.emps) AS store, rtrim(s.grupos) AS stock_group, rtrim(s.estos) AS account, rtrim(s.cunis) AS unit,
           rtrim(s.cpros) AS product, s.sqtds, l.flag, rtrim(l.descr) AS group_name
    FROM stock_balances s, code_lists l
    WHERE l.list_name = 'stock_group' AND l.flag BETWEEN 1 AND 2 AND l.tenant = s.tenant AND upper(rtrim(l.code)) = upper(rtrim(s.grupos))
)
SELECT c.tenant, store AS Empresa, stock_group AS Cod_Gr_Est, max(group_name) AS Desc_Gr_Est, account AS Cod_Cta_Est,
       max(rtrim(o.rclis)) AS Desc_Cta_Est, flag::VARCHAR AS Tipo_inventario, unit AS Unidade, c.product AS Cod_Prod,
       v.pcuss::VARCHAR AS Custo_Produto, v.pvens::VARCHAR AS Preco_Venda, trunc(sum(sqtds))::INTEGER AS Qtd,
       sum(sqtds * unit_cost)::DECIMAL(38,9) AS Custo_Real, sum(sqtds * unit_price)::DECIMAL(38,9) AS Pr_Venda_Real
FROM counted c
LEFT JOIN product_value v ON v.tenant = c.tenant AND v.product = upper(c.product)
LEFT JOIN parties o ON o.tenant = c.tenant AND upper(rtrim(o.iclis)) = upper(account)
GROUP BY c.tenant, store, stock_group, account, flag, unit, c.product, v.pcuss, v.pvens
