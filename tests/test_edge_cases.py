# All rows in these tests are made up for the tests.
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import D, GROUPS, T, line, tables

from ourives.plans.catalog import build_product_catalog, build_product_sold_flag
from ourives.plans.parties import build_customers, build_sellers
from ourives.plans.sales import build_sales
from ourives.plans.stock import build_stock_valuation
from ourives.plans.targets import build_seller_targets, build_store_targets


def test_sales_rounds_each_line_then_truncates_quantity(spark):
    src = tables(spark, movement_lines=[line(totas=D("1.0005"), qtds=D("1.4")),
                                        line(totas=D("1.0005"), qtds=D("1.4"))],
                 major_groups=GROUPS)
    r = build_sales(src).collect()
    assert len(r) == 1 and r[0].Total_Liq == Decimal("2.002") and r[0].Qtd == 2


def test_sales_groups_on_the_full_timestamp(spark):
    src = tables(spark, movement_lines=[line(datas=T("2024-01-02 09:00:00")),
                                        line(datas=T("2024-01-02 15:00:00"))],
                 major_groups=GROUPS)
    r = build_sales(src).collect()
    assert len(r) == 2 and {x.Data for x in r} == {dt.date(2024, 1, 2)}
    assert {x.ID_Venda for x in r} == {"C1-2024-01-02"}


def test_grouped_sales_stay_where_their_lines_were_sent(spark, capsys):
    src = tables(spark, movement_lines=[line()], major_groups=GROUPS)
    for newest_first, dealt in ((True, "rangepartitioning(tenant"), (False, "hashpartitioning(tenant")):
        build_sales(src, keep_order_column=newest_first).explain()
        grouping = capsys.readouterr().out.split("Exchange " + dealt)[0]
        assert "Aggregate(keys=[tenant" in grouping and "Exchange hashpartitioning" not in grouping.split("BroadcastExchange")[0]


@pytest.mark.parametrize("newest_first", [False, True])
def test_lines_move_once_on_their_way_to_events(spark, capsys, newest_first):
    later = T("2024-01-03 10:00:00")
    src = tables(spark, major_groups=GROUPS,
                 movement_lines=[line(cpros="A"), line(cpros="B", datas=later), line(cpros="C", empdopnums="01vda1  "),
                                 line(cpros="D", empdopnums="01VDA2"), line(cpros="E", empdopnums="01VDA3"), line(cpros="F", empdopnums="01VDA4", datas=None)],
                 operations=[dict(empdopnums="01VDA1 ", codevents="10"), dict(empdopnums="01VDA1", codevents="20"),
                             dict(empdopnums="01VDA2", codevents=None), dict(empdopnums="01VDA4", codevents="30"), dict(empdopnums="01VDA9", codevents="40")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        sales = build_sales(src.with_override("major_groups", F.broadcast(src["major_groups"])), keep_order_column=newest_first)
        sales.explain("formatted")
        found = sorted((r.Cod_Prod, r.Evento or "") for r in sales.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == [("A", "10"), ("A", "20"), ("B", "10"), ("B", "20"), ("C", "10"), ("C", "20"), ("D", ""), ("E", ""), ("F", "30")]
    moved = [node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node and "totbrts" in node]
    assert len(moved) == 1


def test_sales_filters_operation_type_and_group(spark):
    src = tables(spark, movement_lines=[
        line(tipoops=89, cpros="A"), line(tipoops=90, cpros="B"), line(tipoops=None, cpros="C"),
        line(ggrus="NR", cpros="D"), line(ggrus="NL", cpros="E"), line(ggrus="XX", cpros="F"),
        line(ggrus="pa  ", cpros="G")], major_groups=GROUPS)
    assert sorted(r.Cod_Prod for r in build_sales(src).collect()) == ["A", "G"]


def test_sales_id_with_null_customer_and_doubled_header(spark):
    src = tables(spark, movement_lines=[line(iclis=None, totas=D(3))], major_groups=GROUPS,
                 operations=[dict(empdopnums="01VDA1", codevents="E1"),
                             dict(empdopnums="01vda1  ", codevents="E1")])
    r = build_sales(src).collect()
    assert len(r) == 1 and r[0].ID_Venda == "-2024-01-02" and r[0].Total_Liq == Decimal("6.000")


def test_catalog_markers_subgroups_policies_and_ties(spark):
    cl = [dict(list_name="collection", code="C1", descr="COLECAO SOL"),
          dict(list_name="collection", code="C2", descr="NOVA COLEÇÃO MAR"),
          dict(list_name="collection", code="C3", descr="COLECAO"),
          dict(list_name="subgroup", code="A 01", descr="com branco"),
          dict(list_name="subgroup", code="A01", descr="sem branco")]
    prods = [dict(cpros="P1", colecoes="C1", cgrus="A ", sgrus="01", mercs="PA", pcuss=D(10),
                  pvens=D(20), moecusfs="USD", dtincs=T("2024-01-01 00:00:00")),
             dict(cpros="P2", colecoes="C2", cgrus="B", mercs="PA", dtincs=T("2024-01-01 00:00:00")),
             dict(cpros="P3", colecoes="C3", cgrus="B", mercs="PA", dtincs=T("2024-01-01 00:00:00"))]
    quotes = [dict(cmoes="USD", datas=T("2024-05-01 00:00:00"), valos=D(5)),
              dict(cmoes="USD ", datas=T("2024-05-01 00:00:00"), valos=D(6)),
              dict(cmoes="USD", datas=T("2024-04-01 00:00:00"), valos=D(9))]
    pol = [dict(cpros="P1", qmins=D(5), qideal=D(8)), dict(cpros="p1 ", qmins=None, qideal=D(12))]
    src = tables(spark, products=prods, major_groups=GROUPS, code_lists=cl, fx_quotes=quotes,
                 stock_policies=pol)
    out = build_product_catalog(src).collect()
    by = {}
    for r in out:
        by.setdefault(r.Cod_Prod, []).append(r)
    assert {r.Colecao for r in out} == {"SOL", "NOVA MAR", "COLECAO"}
    p1 = by["P1"]
    assert len(p1) == 2 and {r.Cotacao for r in p1} == {Decimal("5.0000"), Decimal("6.0000")}
    assert {r.Custo_Real for r in p1} == {Decimal("50.0000"), Decimal("60.0000")}
    assert {r.Desc_Subgr for r in p1} == {"com branco"}
    assert {(r.Estoque_Minimo, r.Estoque_Ideal) for r in p1} == {(Decimal("0.0000"), Decimal("12.0000"))}
    p2 = by["P2"][0]
    assert p2.Cotacao is None and p2.Estoque_Minimo == Decimal("0.0000") and p2.Estoque_Ideal is None


def test_sold_flag_needs_finished_goods_and_any_operation_type(spark):
    groups = GROUPS + [dict(codigos="BRD", descs="Brindes", relgers=1)]
    prods = [dict(cpros="P1", mercs="PA", cgrus="A", dtincs=T("2024-01-01 00:00:00")),
             dict(cpros="P2", mercs="BRD", cgrus="A", dtincs=T("2024-01-01 00:00:00"))]
    lines = [line(cpros="P1", tipoops=95), line(cpros="P2", ggrus="BRD")]
    src = tables(spark, products=prods, major_groups=groups, movement_lines=lines)
    flags = {r.Cod_Prod: (r.Vendeu, r.lines) for r in build_product_sold_flag(src).collect()}
    assert flags == {"P1": ("Sim", 1), "P2": ("Nao", 0)}
    cat = {r.Cod_Prod: r.Vendeu for r in build_product_catalog(src).collect()}
    assert cat == {"P1": "Sim", "P2": "Nao"}


def _stock(spark, quotes, cpros="P1", sqtds=2):
    return tables(
        spark,
        stock_balances=[dict(emps="01", grupos="G1", estos="E1", cunis="UN", cpros=cpros,
                             sqtds=D(sqtds))],
        products=[dict(cpros="P1", custofs=D(10), pcuss=D(10), pvens=D("12.5"), moecusfs="USD",
                       mercs="PA", cgrus="A", dtincs=T("2024-01-01 00:00:00"))],
        code_lists=[dict(list_name="stock_group", code="G1", descr="Loja", flag=1)],
        fx_quotes=quotes)


def test_stock_tied_rates_inflate_quantity_and_value(spark):
    q = lambda *v: [dict(cmoes="USD", datas=T("2024-05-01 00:00:00"), valos=D(x)) for x in v]
    r = build_stock_valuation(_stock(spark, q(5, 5))).collect()
    assert (r[0].Qtd, r[0].Custo_Real) == (2, Decimal("100.000000000"))
    r = build_stock_valuation(_stock(spark, q(5, 6))).collect()
    assert (r[0].Qtd, r[0].Custo_Real) == (4, Decimal("220.000000000"))
    r = build_stock_valuation(_stock(spark, [])).collect()
    assert (r[0].Qtd, r[0].Custo_Real, r[0].Custo_Produto, r[0].Preco_Venda) == (
        2, Decimal("20.000000000"), "10.00", "12.50")
    r = build_stock_valuation(_stock(spark, q(5), cpros="NOPE", sqtds="-2.7")).collect()
    assert (r[0].Qtd, r[0].Custo_Real, r[0].Pr_Venda_Real) == (-2, None, None)


def test_customer_ages_status_and_parent(spark):
    src = tables(spark, parties=[
        dict(iclis="C1", rclis="Ana ", contaprinc="GONE", contavens="v1 ",
             nascs=T("2000-12-31 10:00:00"), inativas=None, emails="  Ana@X.com  "),
        dict(iclis="V1", rclis="Vera", inativas=0)])
    r = {x.Cod_Cliente: x for x in build_customers(src, as_of="2024-01-01").collect()}
    c = r["C1"]
    assert (c.Idade, c.Status, c.Conta_Principal, c.Consultora) == (24, "Inativo", "Ana", "Vera")
    assert (c.Dia_Nascimento, c.Mes_Nascimento, c.Email) == (31, 12, "  ana@x.com")
    assert r["V1"].Status == "Ativo"


def test_unknown_seller_defaults(spark):
    src = tables(spark, movement_lines=[line(vends=None), line(vends="V9")],
                 parties=[dict(iclis="V8", rclis="  ")])
    got = {(r.Grupo, r.Cod_Funcionario, r.Nome) for r in build_sellers(src).collect()}
    assert got == {("", "", "Sem Vendedor"), ("", "V9", "Sem Vendedor")}


def test_targets_keep_largest_amount(spark):
    t0, t1 = T("2024-01-01 00:00:00"), T("2024-01-31 00:00:00")
    src = tables(spark,
                 seller_target_rows=[dict(emps="01", usuars="V1", datinis=t0, datfins=t1, cotas=D("100.9")),
                                     dict(emps="01 ", usuars="v1", datinis=t0, datfins=t1, cotas=D(50)),
                                     dict(emps="01", usuars="V1", datinis=t0, datfins=t1, cotas=None)],
                 store_target_rows=[dict(emps="01", dtinis=t0, dtfims=t1, metasemp=D("100.9")),
                                    dict(emps="01", dtinis=t0, dtfims=t1, metasemp=D(50))])
    s = build_seller_targets(src).collect()
    assert [(r.Empresa, r.Usuario, r.Cota) for r in s] == [("01", "V1", 100)]
    assert [r.MetasEmp for r in build_store_targets(src).collect()] == [100]


def test_padded_keys_match_but_leading_blanks_do_not(spark):
    src = tables(spark, movement_lines=[line(emps="ab  ", cpros="X"), line(emps=" AB", cpros="Y")],
                 stores=[dict(cemps="AB", **{"class": "Shopping"}, razas="Loja AB")],
                 major_groups=GROUPS)
    got = {r.Cod_Prod: r.Classificacao_Emp for r in build_sales(src).collect()}
    assert got == {"X": "Shopping", "Y": None}
