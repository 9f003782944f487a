-- uses: sales
-- Distinct buying customers per tenant, store and month, counted exactly (DuckDB).
SELECT tenant, Empresa, strftime(Data, '%Y-%m') AS month,
       CAST(count(DISTINCT Cod_Cliente) AS BIGINT) AS customers_est
FROM sales GROUP BY 1, 2, 3
