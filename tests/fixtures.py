"""Small hand-made tables with NULLs, ties, thresholds and odd JSON.

All names, tax ids and values are made up for the tests.
"""

from erario.sources.tables import RAW_SCHEMAS

N1 = ('{"codigoTipoClassificador":33,"nomeTipoClassificador":"Natureza de Despesa",'
      '"nomeClassificador":"3.3.90.39","valoresClassificador":["3","3","90","39"]}')
N2 = ('{"codigoTipoClassificador":"33","nomeTipoClassificador":"Natureza de Despesa",'
      '"nomeClassificador":"4.4.90.52","valoresClassificador":["4","4","90","52"]}')
F1 = ('{"codigoTipoClassificador":28,"nomeTipoClassificador":"Fonte de Recurso",'
      '"nomeClassificador":"5.00","valoresClassificador":["5","00"]}')
F2 = ('{"codigoTipoClassificador":28,"nomeTipoClassificador":"Fonte de Recurso",'
      '"nomeClassificador":"4.01","valoresClassificador":["4","01"]}')
P1 = ('{"codigoTipoClassificador":67,"nomeTipoClassificador":"Programa de Trabalho",'
      '"nomeClassificador":"01.10.101.03.126.500.2000",'
      '"valoresClassificador":["01","10","101","03","126","500","2000"]}')

CPF = "123.456.789-01"
CNPJ = "12.345.678/0001-90"


def arr(*xs):
    return "[" + ",".join(xs) + "]"


def product(pid, name, unit, qty="1", price="1.00", total="1.00"):
    name_part = f'"nomeProdutoGenerico":"{name}",' if name is not None else ""
    return (f'{{"id":{pid},{name_part}"descricaoProdutoGenerico":"d","unidadeFornecimentoGenerico":"{unit}",'
            f'"quantidade":{qty},"precoUnitario":{price},"precoTotal":{total}}}')


ITEMS_1 = arr('{"valor":60.00,"classificadoresStr":"3.3.90.39.5.00","classificadores":' + arr(N1, F1) + '}',
              '{"valor":"40.00","classificadoresStr":"x","classificadores":[]}')
ITEMS_2 = arr('{"valor":50.50,"classificadoresStr":"3.3.90.39.4.01"}')


def empenho(id_, ug, doc, name, issued, posted, valor, cls, itens=None, prod=None, status="CONTABILIZADO",
            ano=None, codigo=None):
    from decimal import Decimal
    ano = ano or (int(issued[:4]) if issued else 2024)
    return (id_, codigo or f"NE{id_}", ano, ug, f"UG {ug}" if ug else None, doc, name, issued, posted,
            "ORDINARIO", status, "NENHUMA", "1", Decimal(valor) if valor is not None else None, cls, itens, prod)


def commitments_rows():
    return [
        empenho(1, "010", CPF, "Ana Antiga", "2023-12-31", "2024-01-02", "100.00", arr(N1, F1, P1), ITEMS_1,
                arr(product(9, "Caneta", "UN"), product(7, "Papel", "CX")), ano=2023),
        empenho(2, "010", CPF, "Ana Nova", "2024-02-29 00:00:00", "NULL", "50.50", arr(N1, N1, F2), ITEMS_2,
                arr(product('"7"', "Papel A4", ""))),
        empenho(3, "020", CNPJ, "Beta SA", "2024-03-02", None, "70.00", arr(N1, N2, F1), None, "[]",
                status="CANCELADO"),
        empenho(4, "020", "NULL", "Sem Doc", "2024-07-01", "2024-07-01", "30.00", "[]", None, None),
        empenho(5, None, CNPJ, "Beta Ltda", None, None, "10.00", arr(N1), None, None),
        empenho(6, "010", None, None, "2024-02-01", "2024-02-01", "20.00", arr(N1), None,
                arr(product(5, None, "UN"))),
    ]


def commitments_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else commitments_rows(), RAW_SCHEMAS["empenhos"])


def registry_df(spark):
    rows = [("010", 2023, "Sec. Saúde", None, None, "EXECUTIVO", None),
            ("010", 2024, "Secretaria da Saúde", "SS", "DIRETA", "EXECUTIVO", "Fortaleza"),
            ("030", 2024, "Fazenda", None, None, "EXECUTIVO", None)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["unidade_gestora"])


def orders_df(spark):
    import datetime as dt
    from decimal import Decimal
    d = dt.date(2024, 1, 5)
    rows = [("2024OB1", 2024, "NE1", "010", d, "PAGAMENTO", Decimal("60.00")),
            ("2024OB2", 2024, "NE1", "010", d, "ESTORNO", Decimal("10.00")),
            ("2024OB2", 2024, "NE1", "010", d, "ESTORNO", Decimal("10.00")),
            ("2024OB3", 2024, "NE3", "020", d, "RETENCAO", Decimal("5.00")),
            ("2024OB4", 2024, "NE2", "999", d, "PAGAMENTO", Decimal("1.00"))]
    return spark.createDataFrame(rows, RAW_SCHEMAS["ordem_bancaria_orcamentaria"])


def sales_tables(spark):
    import datetime as dt
    from decimal import Decimal as D
    t = {
        "categoria": [(1, "Bebidas"), (2, "Áudio")],
        "produto": [(1, "Suco", 1, D("2.00"), D("5.00")), (2, "Fone", 2, D("100.00"), D("300.00")),
                    (3, "Avulso", None, D("1.00"), D("2.00"))],
        "pessoa_fisica": [(1, "Ana", None, None), (2, "Ana", None, None), (3, "Bia", None, None)],
        "nota_fiscal": [(101, "1", dt.date(2024, 1, 1), 1, 3, 1, D("100.00")),
                        (102, "1", dt.date(2024, 1, 2), 2, 3, 2, D("200.00")),
                        (103, "1", dt.date(2024, 1, 3), 3, 99, 1, D("50.00")),
                        (104, "1", None, 3, 1, None, None)],
        "item_nota_fiscal": [(101, 1, 1, 100, D("700.00")), (101, 2, 2, 3, D("900.00")), (102, 1, 3, 1, D("2.00")),
                             (102, 1, 3, 1, D("2.00"))],
        "endereco": [(1, 1, "RESIDENCIAL", "1"), (1, 2, "COMERCIAL", "2"), (2, 1, "RESIDENCIAL", "3"),
                     (3, 3, "RESIDENCIAL", "4")],
        "bairro": [(1, "Centro", 1), (2, "Aldeota", 1), (3, "Centro", 2)],
        "cidade": [(1, "Fortaleza", 1), (2, "Sobral", 1)],
        "estado": [(1, "CE", "Ceará")],
    }
    return {k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in t.items()}
