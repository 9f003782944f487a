-- Every seller code seen on movement lines, with group and name (DuckDB).
SELECT DISTINCT m.tenant,
       coalesce(rtrim(p.grupos), '') AS Grupo,
       coalesce(rtrim(m.vends), '') AS Cod_Funcionario,
       coalesce(rtrim(p.rclis), 'Sem Vendedor') AS Nome
FROM movement_lines m
LEFT JOIN parties p ON p.tenant = m.tenant AND upper(rtrim(p.iclis)) = upper(rtrim(m.vends))
