-- uses: sales
-- Ten best products by net per tenant store, ties kept (DuckDB).
WITH g AS (
    SELECT tenant, Empresa, Cod_Prod, CAST(sum(Total_Liq) AS DECIMAL(30,3)) AS net,
           CAST(sum(Qtd) AS BIGINT) AS qty
    FROM sales GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY tenant, Empresa ORDER BY net DESC) AS INTEGER) AS rank FROM g
)
SELECT tenant, Empresa, Cod_Prod, net, qty, rank FROM r WHERE rank <= 10
