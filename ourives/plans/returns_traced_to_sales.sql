-- Every returned product with the newest linked sale of it (DuckDB).
WITH line AS (
    SELECT *, upper(rtrim(empdopnums)) AS operation, upper(rtrim(cpros)) AS product FROM movement_lines
), candidate AS (
    SELECT l.tenant, upper(rtrim(l.empdopnums)) AS return_operation, s.product, s.operation, s.datas,
           upper(rtrim(s.emps)) AS store, upper(rtrim(s.vends)) AS seller
    FROM return_links l JOIN line s ON s.tenant = l.tenant AND s.product = upper(rtrim(l.cpros)) AND s.operation = upper(rtrim(l.origdopnums))
    WHERE s.tipoops < 90 AND EXISTS (FROM major_groups g WHERE g.tenant = s.tenant AND g.relgers <> 2 AND upper(rtrim(g.codigos)) = upper(rtrim(s.ggrus)))
), sale AS (
    FROM candidate QUALIFY 1 = row_number() OVER (PARTITION BY tenant, return_operation, product
        ORDER BY datas DESC NULLS LAST, operation DESC NULLS LAST, store DESC NULLS LAST, seller DESC NULLS LAST)
), returned AS (
    SELECT tenant, operation, product, max(datas)::DATE AS day, -sum(qtds) AS quantity, -sum(totas) AS amount
    FROM line WHERE tipoops = 91 GROUP BY ALL
)
SELECT r.tenant, r.operation AS return_operation, r.product AS Cod_Prod, r.day AS return_date, r.quantity::DECIMAL(22,3) AS quantity,
       r.amount::DECIMAL(24,4) AS amount, s.operation AS sale_operation, s.datas::DATE AS sale_date, s.store AS sale_store,
       s.seller AS sale_seller, (r.day - s.datas::DATE)::INT AS days
FROM returned r LEFT JOIN sale s ON (s.tenant, s.return_operation, s.product) = (r.tenant, r.operation, r.product)
