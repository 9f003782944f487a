-- Cleaned store list per tenant (DuckDB).
SELECT tenant, rtrim(cemps) AS Empresa, rtrim(class) AS Classificacao, rtrim(razas) AS RazaoSocial
FROM stores
