-- uses: returns_traced_to_sales
-- Share of each product's sold quantity that comes back (DuckDB).
SELECT tenant, Cod_Prod, sum(sold)::DECIMAL(22,3) AS sold, sum(returned)::DECIMAL(32,3) AS returned, sum(untraced)::DECIMAL(32,3) AS untraced,
       CASE WHEN sum(sold) > 0 THEN sum(returned)::DOUBLE / sum(sold)::DOUBLE END AS rate
FROM (
    SELECT tenant, upper(rtrim(cpros)) AS Cod_Prod, qtds AS sold, 0 AS returned, 0 AS untraced FROM movement_lines l
    WHERE tipoops < 90 AND EXISTS (FROM major_groups g WHERE g.tenant = l.tenant AND g.relgers <> 2 AND upper(rtrim(g.codigos)) = upper(rtrim(l.ggrus)))
    UNION ALL
    SELECT tenant, Cod_Prod, 0, if(sale_operation IS NULL, 0, quantity), if(sale_operation IS NULL, quantity, 0) FROM returns_traced_to_sales
) GROUP BY tenant, Cod_Prod
