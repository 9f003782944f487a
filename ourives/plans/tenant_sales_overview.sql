-- uses: sales
-- Monthly overview per tenant with its share of the month's net (DuckDB).
WITH g AS (
    SELECT tenant, strftime(Data, '%Y-%m') AS month,
           CAST(count(DISTINCT Empresa) AS BIGINT) AS stores,
           CAST(count(DISTINCT (Empresa, Operacao, No_Oper)) AS BIGINT) AS operations,
           CAST(count(DISTINCT CASE WHEN Cod_Cliente <> '000000000' THEN Cod_Cliente END) AS BIGINT) AS buyers,
           CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net
    FROM sales GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(net) OVER (PARTITION BY month) <> 0
               THEN CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM g
