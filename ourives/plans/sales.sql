-- Reportable sales per tenant, operation and item, written for DuckDB over
-- the source tables registered as views under their names.
WITH lines AS (
    SELECT m.*, s.class AS s_class, o.codevents AS o_codevents,
           e.descr AS e_descr, p.rclis AS p_rclis
    FROM movement_lines m
    JOIN major_groups g
      ON g.tenant = m.tenant AND upper(rtrim(g.codigos)) = upper(rtrim(m.ggrus)) AND g.relgers <> 2
    LEFT JOIN stores s
      ON s.tenant = m.tenant AND upper(rtrim(s.cemps)) = upper(rtrim(m.emps))
    LEFT JOIN operations o
      ON o.tenant = m.tenant AND upper(rtrim(o.empdopnums)) = upper(rtrim(m.empdopnums))
    LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'sales_event') e
      ON e.tenant = m.tenant AND upper(rtrim(e.code)) = upper(rtrim(o.codevents))
    LEFT JOIN parties p
      ON p.tenant = m.tenant AND upper(rtrim(p.iclis)) = upper(rtrim(m.vends))
    WHERE m.tipoops < 90
)
SELECT
    tenant,
    rtrim(emps) AS Empresa,
    rtrim(s_class) AS Classificacao_Emp,
    rtrim(dopes) AS Operacao,
    CAST(tipoops AS VARCHAR) AS Tipo_operacao,
    CAST(numes AS BIGINT) AS No_Oper,
    CAST(datas AS DATE) AS Data,
    rtrim(iclis) AS Cod_Cliente,
    rtrim(rclis) AS Nome_Cliente,
    rtrim(vends) AS Cod_Vend,
    rtrim(p_rclis) AS Consultora,
    rtrim(ggrus) AS Grande_Grupo,
    rtrim(cpros) AS Cod_Prod,
    rtrim(codbarras) AS Cod_Barras,
    rtrim(codtams) AS Tamanho,
    CAST(trunc(sum(qtds)) AS BIGINT) AS Qtd,
    CAST(sum(CAST(totas AS DECIMAL(10,3))) AS DECIMAL(20,3)) AS Total_Liq,
    CAST(sum(CAST(valrats AS DECIMAL(10,3))) AS DECIMAL(20,3)) AS Desconto,
    CAST(sum(valdescs - valrats) AS DECIMAL(25,4)) AS Desconto_validado,
    CAST(sum(CAST(custos AS DECIMAL(10,3))) AS DECIMAL(20,3)) AS Custo,
    CAST(sum(CAST(totbrts AS DECIMAL(10,3))) AS DECIMAL(20,3)) AS Total_Bruto,
    rtrim(o_codevents) AS Evento,
    rtrim(e_descr) AS Desc_Evento,
    concat(coalesce(rtrim(iclis), ''), '-', strftime(CAST(datas AS DATE), '%Y-%m-%d')) AS ID_Venda
FROM lines
GROUP BY tenant, rtrim(emps), rtrim(s_class), rtrim(dopes), tipoops, numes, datas, rtrim(iclis),
         rtrim(rclis), rtrim(vends), rtrim(p_rclis), rtrim(ggrus), rtrim(cpros), rtrim(codbarras),
         rtrim(codtams), rtrim(o_codevents), rtrim(e_descr)
