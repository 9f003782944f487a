-- One target per tenant, store and raw period; largest amount wins (DuckDB).
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant, upper(rtrim(emps)), dtinis, dtfims
        ORDER BY metasemp DESC NULLS LAST, emps DESC) AS rn
    FROM store_target_rows
)
SELECT tenant, rtrim(emps) AS Empresa, CAST(dtinis AS DATE) AS Data_Inicio,
       CAST(dtfims AS DATE) AS Data_Fim, CAST(trunc(metasemp) AS INTEGER) AS MetasEmp
FROM r WHERE rn = 1
