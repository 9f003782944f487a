-- One quota per tenant, store, seller and raw period; largest amount wins (DuckDB).
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant, upper(rtrim(emps)), upper(rtrim(usuars)), datinis, datfins
        ORDER BY cotas DESC NULLS LAST, emps DESC, usuars DESC) AS rn
    FROM seller_target_rows
)
SELECT tenant, rtrim(emps) AS Empresa, CAST(datinis AS DATE) AS Data_Inicio,
       CAST(datfins AS DATE) AS Data_Fim, rtrim(usuars) AS Usuario,
       CAST(trunc(cotas) AS INTEGER) AS Cota
FROM r WHERE rn = 1
