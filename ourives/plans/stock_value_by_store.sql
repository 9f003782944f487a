-- uses: stock_valuation
-- Stock quantity and value per tenant, store and inventory type (DuckDB).
SELECT tenant, Empresa, Tipo_inventario, CAST(sum(Qtd) AS BIGINT) AS qty,
       CAST(sum(Custo_Real) AS DECIMAL(38,9)) AS cost, CAST(sum(Pr_Venda_Real) AS DECIMAL(38,9)) AS sale,
       CAST(count(DISTINCT Cod_Prod) AS BIGINT) AS products
FROM stock_valuation GROUP BY 1, 2, 3
