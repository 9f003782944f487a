-- uses: sales, latest_fx_rate_single
-- Monthly margin with costs at the rate of the sale's day and at the newest rate (DuckDB).
WITH product AS (
    SELECT tenant, upper(rtrim(cpros)) AS code, custofs, upper(rtrim(moecusfs)) AS currency FROM products
    QUALIFY 1 = row_number() OVER (PARTITION BY tenant, upper(rtrim(cpros)) ORDER BY custofs DESC NULLS LAST, upper(moecusfs) DESC NULLS LAST)
), quote AS (
    SELECT tenant, upper(rtrim(cmoes)) AS currency, datas::DATE AS day, valos FROM fx_quotes WHERE datas IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY tenant, upper(rtrim(cmoes)), datas::DATE ORDER BY datas DESC, valos DESC NULLS LAST)
), costed AS (
    SELECT s.tenant, strftime(s.Data, '%Y-%m') AS month, s.Grande_Grupo, s.Total_Liq, p.custofs,
           s.Qtd::DECIMAL(12,0) * p.custofs AS cost, coalesce(q.valos, 1) AS rate_then, coalesce(n.valos, 1) AS rate_now
    FROM sales s LEFT JOIN product p ON p.tenant = s.tenant AND p.code = upper(rtrim(s.Cod_Prod))
    ASOF LEFT JOIN quote q ON q.tenant = s.tenant AND q.currency = p.currency AND s.Data >= q.day
    LEFT JOIN latest_fx_rate_single n ON n.tenant = s.tenant AND upper(rtrim(n.cmoes)) = p.currency
)
SELECT tenant, month, Grande_Grupo, sum(Total_Liq)::DECIMAL(30,3) AS net, sum(cost * rate_then)::DECIMAL(38,6) AS cost_then,
       sum(cost * rate_now)::DECIMAL(38,6) AS cost_now, (sum(Total_Liq) - sum(cost * rate_then))::DECIMAL(38,6) AS margin_then,
       (sum(Total_Liq) - sum(cost * rate_now))::DECIMAL(38,6) AS margin_now, count(*) FILTER (custofs IS NULL) AS uncosted
FROM costed GROUP BY ALL
