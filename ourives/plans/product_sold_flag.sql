-- Per tenant product code: sold flag and qualifying line count (DuckDB).
WITH lines AS (
    SELECT m.tenant, upper(rtrim(m.cpros)) AS k, count(*) AS n
    FROM movement_lines m
    WHERE EXISTS (SELECT 1 FROM major_groups g
                  WHERE g.tenant = m.tenant AND upper(rtrim(g.codigos)) = upper(rtrim(m.ggrus))
                    AND g.relgers <> 2)
    GROUP BY 1, 2
), finished AS (
    SELECT DISTINCT tenant, upper(rtrim(cpros)) AS k FROM products
    WHERE upper(rtrim(mercs)) IN ('PA', 'PRA')
), codes AS (
    SELECT DISTINCT tenant, rtrim(cpros) AS Cod_Prod FROM products
)
SELECT c.tenant, c.Cod_Prod,
       CASE WHEN f.k IS NOT NULL AND l.n IS NOT NULL THEN 'Sim' ELSE 'Nao' END AS Vendeu,
       CAST(CASE WHEN f.k IS NOT NULL AND l.n IS NOT NULL THEN l.n ELSE 0 END AS BIGINT) AS lines
FROM codes c
LEFT JOIN finished f ON f.tenant = c.tenant AND f.k = upper(c.Cod_Prod)
LEFT JOIN lines l ON l.tenant = c.tenant AND l.k = upper(c.Cod_Prod)
