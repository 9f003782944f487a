-- Reportable sales less returns per seller and month (DuckDB).
SELECT tenant, upper(rtrim(vends)) AS seller, strftime(datas, '%Y-%m') AS month,
       coalesce(sum(round(totas, 3)) FILTER (tipoops < 90), 0)::DECIMAL(30,3) AS sales,
       coalesce(sum(round(totas, 3)) FILTER (tipoops = 91), 0)::DECIMAL(30,3) AS returns,
       sum(round(totas, 3))::DECIMAL(31,3) AS base
FROM movement_lines l
WHERE (tipoops < 90 OR tipoops = 91) AND rtrim(vends) <> ''
  AND EXISTS (FROM major_groups g WHERE g.tenant = l.tenant AND g.relgers <> 2 AND upper(rtrim(g.codigos)) = upper(rtrim(l.ggrus)))
GROUP BY ALL
