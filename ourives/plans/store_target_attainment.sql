-- uses: sales, store_targets
-- Each store target beside the store's net sales in its period (DuckDB).
SELECT t.tenant, t.Empresa, t.Data_Inicio, t.Data_Fim, t.MetasEmp,
       CAST(coalesce((SELECT sum(s.Total_Liq) FROM sales s
                      WHERE s.tenant = t.tenant AND upper(s.Empresa) = upper(t.Empresa)
                        AND s.Data BETWEEN t.Data_Inicio AND t.Data_Fim), 0) AS DECIMAL(30,3)) AS net,
       CASE WHEN t.MetasEmp <> 0 THEN CAST(coalesce((SELECT sum(s.Total_Liq) FROM sales s
                      WHERE s.tenant = t.tenant AND upper(s.Empresa) = upper(t.Empresa)
                        AND s.Data BETWEEN t.Data_Inicio AND t.Data_Fim), 0) AS DOUBLE) / t.MetasEmp END AS attainment
FROM store_targets t
