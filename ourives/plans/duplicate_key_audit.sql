-- Repeated lookup codes per tenant and lookup table (DuckDB).
WITH r AS (
    SELECT 'stores.cemps' AS lookup, tenant, upper(rtrim(cemps)) AS k, md5(CAST(s AS VARCHAR)) AS h FROM stores s WHERE cemps IS NOT NULL
    UNION ALL SELECT 'parties.iclis', tenant, upper(rtrim(iclis)), md5(CAST(s AS VARCHAR)) FROM parties s WHERE iclis IS NOT NULL
    UNION ALL SELECT 'products.cpros', tenant, upper(rtrim(cpros)), md5(CAST(s AS VARCHAR)) FROM products s WHERE cpros IS NOT NULL
    UNION ALL SELECT 'operations.empdopnums', tenant, upper(rtrim(empdopnums)), md5(CAST(s AS VARCHAR)) FROM operations s WHERE empdopnums IS NOT NULL
    UNION ALL SELECT 'major_groups.codigos', tenant, upper(rtrim(codigos)), md5(CAST(s AS VARCHAR)) FROM major_groups s WHERE codigos IS NOT NULL
    UNION ALL SELECT 'code_lists.code', tenant, list_name || chr(0) || upper(rtrim(code)), md5(CAST(s AS VARCHAR)) FROM code_lists s WHERE code IS NOT NULL
    UNION ALL SELECT 'stock_policies.cpros', tenant, upper(rtrim(cpros)), md5(CAST(s AS VARCHAR)) FROM stock_policies s WHERE cpros IS NOT NULL
), k AS (
    SELECT lookup, tenant, k, count(*) AS n, count(DISTINCT h) AS variants FROM r GROUP BY 1, 2, 3
)
SELECT tenant, lookup, CAST(count(*) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_keys,
       CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       CAST(count(*) FILTER (WHERE n >= 2 AND variants > 1) AS BIGINT) AS conflicting_keys
FROM k GROUP BY 1, 2
