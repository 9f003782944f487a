-- uses: sales
-- First and last sale, sale days, operations and net per customer code (DuckDB).
SELECT tenant, Cod_Cliente, min(Data) AS first_date, max(Data) AS last_date,
       CAST(count(DISTINCT Data) AS BIGINT) AS sale_days,
       CAST(count(DISTINCT (Operacao, No_Oper)) AS BIGINT) AS operations,
       CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net
FROM sales GROUP BY 1, 2
