-- uses: sales
-- Sales rows of every tenant dated in the 2024 calendar year (DuckDB).
SELECT * FROM sales WHERE Data BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
