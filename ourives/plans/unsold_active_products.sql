-- uses: product_catalog
-- Active catalogue products not flagged as sold (DuckDB).
SELECT DISTINCT tenant, Cod_Prod, Desc_Produto, Grande_Grupo, Data_Inclusao
FROM product_catalog WHERE Status = 'Ativo' AND Vendeu = 'Nao'
