-- Products of reported major groups with descriptions, converted prices and stock limits (DuckDB).
WITH reported AS (
    SELECT tenant, upper(rtrim(codigos)) AS major_group, rtrim(descs) AS label FROM major_groups WHERE relgers <> 2
), item AS (
    SELECT *, upper(rtrim(cpros)) AS product, upper(rtrim(mercs)) AS major_group,
           -- the code under which each list describes the product
           {'color': upper(rtrim(codcors)), 'product_group': upper(rtrim(cgrus)), 'subgroup': upper(rtrim(cgrus || sgrus)),
            'collection': upper(rtrim(colecoes)), 'sublevel': upper(rtrim(codscols)), 'purpose': upper(rtrim(codfinp))} AS codes
    FROM products
), described AS (
    SELECT tenant, list_name, upper(rtrim(code)) AS code, rtrim(descr) AS label FROM code_lists
), quote AS (
    SELECT DISTINCT tenant, upper(rtrim(cmoes)) AS currency, valos FROM fx_quotes
    QUALIFY datas = max(datas) OVER (PARTITION BY tenant, upper(rtrim(cmoes)))
), finished_and_sold AS (
    SELECT tenant, product FROM item WHERE major_group IN ('PA', 'PRA')
    INTERSECT
    SELECT l.tenant, upper(rtrim(l.cpros)) FROM movement_lines l SEMI JOIN reported r ON r.tenant = l.tenant AND r.major_group = upper(rtrim(l.ggrus))
), stock_limit AS (
    SELECT tenant, upper(rtrim(cpros)) AS product, min(coalesce(qmins, 0)) AS least, max(qideal) AS ideal FROM stock_policies GROUP BY ALL
)
-- products that differ only in columns shown as a label or a date stay apart
SELECT * EXCLUDE (encoms, situas, dtincs, collection_label) FROM (
SELECT DISTINCT p.encoms, p.situas, p.dtincs, collection.label AS collection_label, p.tenant, rtrim(p.colecoes) AS Cod_Modelo,
    regexp_replace(collection.label, CASE WHEN collection.label ILIKE '%COLECAO %' THEN 'COLECAO ' ELSE 'COLEÇÃO ' END, '', 'gi') AS Colecao,
    rtrim(p.cgrus) AS Cod_Gr, grp.label AS Desc_Gr, rtrim(p.sgrus) AS Cod_Subgr, subgroup.label AS Desc_Subgr,
    rtrim(p.cpros) AS Cod_Prod, rtrim(p.dpros) AS Desc_Produto, p.markupa::DECIMAL(18,4) AS Markup, rtrim(p.moecusfs) AS Moeda,
    quote.valos::DECIMAL(18,4) AS Cotacao, p.pcuss::DECIMAL(18,4) AS Pr_Custo, (p.pcuss * coalesce(quote.valos, 1))::DECIMAL(18,4) AS Custo_Real,
    p.pvens::DECIMAL(18,4) AS Pr_Venda, (p.pvens * coalesce(quote.valos, 1))::DECIMAL(18,4) AS Pr_Venda_Real,
    rtrim(p.mercs) AS Grande_Grupo, reported.label AS Desc_Grande_Grupo, rtrim(p.metals) AS Metal, rtrim(p.codcors) AS Cor, color.label AS Desc_Cor,
    rtrim(p.codscols) AS Sub_Nivel, sublevel.label AS Desc_Sub_Nivel, rtrim(p.cftios) AS Tab_Pr, rtrim(p.codfinp) AS Cod_Finalidade,
    purpose.label AS Desc_Finalidade, if(p.encoms = 1, 'Sim', 'Nao') AS Encomendavel, if(p.situas = 1, 'Ativo', 'Inativo') AS Status,
    if((p.tenant, p.product) IN (SELECT (tenant, product) FROM finished_and_sold), 'Sim', 'Nao') AS Vendeu, p.dtincs::DATE AS Data_Inclusao,
    p.pesoms::DECIMAL(18,4) AS Peso, coalesce(stock_limit.least, 0)::DECIMAL(18,4) AS Estoque_Minimo, stock_limit.ideal::DECIMAL(18,4) AS Estoque_Ideal,
    rtrim(p.cclass) AS Classificacao, rtrim(p.linhas) AS Linha
FROM item p JOIN reported USING (tenant, major_group)
LEFT JOIN stock_limit USING (tenant, product)
LEFT JOIN quote ON quote.tenant = p.tenant AND quote.currency = upper(rtrim(p.moecusfs))
LEFT JOIN described collection ON (collection.tenant, collection.list_name, collection.code) = (p.tenant, 'collection', p.codes.collection)
LEFT JOIN described grp ON (grp.tenant, grp.list_name, grp.code) = (p.tenant, 'product_group', p.codes.product_group)
LEFT JOIN described subgroup ON (subgroup.tenant, subgroup.list_name, subgroup.code) = (p.tenant, 'subgroup', p.codes.subgroup)
LEFT JOIN described color ON (color.tenant, color.list_name, color.code) = (p.tenant, 'color', p.codes.color)
LEFT JOIN described sublevel ON (sublevel.tenant, sublevel.list_name, sublevel.code) = (p.tenant, 'sublevel', p.codes.sublevel)
LEFT JOIN described purpose ON (purpose.tenant, purpose.list_name, purpose.code) = (p.tenant, 'purpose', p.codes.purpose)
)
