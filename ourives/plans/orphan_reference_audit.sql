-- Source rows whose reference code is NULL or matches nothing, per tenant (DuckDB).
WITH refs AS (
    SELECT 'movement_lines.emps' AS reference, c.tenant, c.emps AS code,
           EXISTS (SELECT 1 FROM stores p WHERE p.tenant = c.tenant AND upper(rtrim(p.cemps)) = upper(rtrim(c.emps))) AS hit
    FROM movement_lines c
    UNION ALL SELECT 'movement_lines.cpros', c.tenant, c.cpros,
           EXISTS (SELECT 1 FROM products p WHERE p.tenant = c.tenant AND upper(rtrim(p.cpros)) = upper(rtrim(c.cpros)))
    FROM movement_lines c
    UNION ALL SELECT 'movement_lines.iclis', c.tenant, c.iclis,
           EXISTS (SELECT 1 FROM parties p WHERE p.tenant = c.tenant AND upper(rtrim(p.iclis)) = upper(rtrim(c.iclis)))
    FROM movement_lines c
    UNION ALL SELECT 'movement_lines.vends', c.tenant, c.vends,
           EXISTS (SELECT 1 FROM parties p WHERE p.tenant = c.tenant AND upper(rtrim(p.iclis)) = upper(rtrim(c.vends)))
    FROM movement_lines c
    UNION ALL SELECT 'movement_lines.empdopnums', c.tenant, c.empdopnums,
           EXISTS (SELECT 1 FROM operations p WHERE p.tenant = c.tenant AND upper(rtrim(p.empdopnums)) = upper(rtrim(c.empdopnums)))
    FROM movement_lines c
    UNION ALL SELECT 'movement_lines.ggrus', c.tenant, c.ggrus,
           EXISTS (SELECT 1 FROM major_groups p WHERE p.tenant = c.tenant AND upper(rtrim(p.codigos)) = upper(rtrim(c.ggrus)))
    FROM movement_lines c
    UNION ALL SELECT 'stock_balances.cpros', c.tenant, c.cpros,
           EXISTS (SELECT 1 FROM products p WHERE p.tenant = c.tenant AND upper(rtrim(p.cpros)) = upper(rtrim(c.cpros)))
    FROM stock_balances c
    UNION ALL SELECT 'stock_balances.estos', c.tenant, c.estos,
           EXISTS (SELECT 1 FROM parties p WHERE p.tenant = c.tenant AND upper(rtrim(p.iclis)) = upper(rtrim(c.estos)))
    FROM stock_balances c
    UNION ALL SELECT 'products.moecusfs', c.tenant, c.moecusfs,
           EXISTS (SELECT 1 FROM fx_quotes p WHERE p.tenant = c.tenant AND p.datas IS NOT NULL
                   AND upper(rtrim(p.cmoes)) = upper(rtrim(c.moecusfs)))
    FROM products c
    UNION ALL SELECT 'parties.contaprinc', c.tenant, c.contaprinc,
           EXISTS (SELECT 1 FROM parties p WHERE p.tenant = c.tenant AND upper(rtrim(p.iclis)) = upper(rtrim(c.contaprinc)))
    FROM parties c
    UNION ALL SELECT 'parties.contavens', c.tenant, c.contavens,
           EXISTS (SELECT 1 FROM parties p WHERE p.tenant = c.tenant AND upper(rtrim(p.iclis)) = upper(rtrim(c.contavens)))
    FROM parties c
)
SELECT tenant, reference, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS null_codes,
       CAST(count(*) FILTER (WHERE code IS NOT NULL AND NOT hit) AS BIGINT) AS unmatched
FROM refs GROUP BY 1, 2
