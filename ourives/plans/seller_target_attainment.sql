-- uses: sales, seller_targets
-- Each seller quota beside the seller's net sales in its store and period (DuckDB).
SELECT t.tenant, t.Empresa, t.Usuario, t.Data_Inicio, t.Data_Fim, t.Cota,
       CAST(coalesce((SELECT sum(s.Total_Liq) FROM sales s
                      WHERE s.tenant = t.tenant AND upper(s.Empresa) = upper(t.Empresa)
                        AND upper(s.Cod_Vend) = upper(t.Usuario)
                        AND s.Data BETWEEN t.Data_Inicio AND t.Data_Fim), 0) AS DECIMAL(30,3)) AS net,
       CASE WHEN t.Cota <> 0 THEN CAST(coalesce((SELECT sum(s.Total_Liq) FROM sales s
                      WHERE s.tenant = t.tenant AND upper(s.Empresa) = upper(t.Empresa)
                        AND upper(s.Cod_Vend) = upper(t.Usuario)
                        AND s.Data BETWEEN t.Data_Inicio AND t.Data_Fim), 0) AS DOUBLE) / t.Cota END AS attainment
FROM seller_targets t
