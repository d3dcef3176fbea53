"""Models and behavioural reports: held-out quality on planted patterns, brute-force scoring checks."""

import math
import statistics

import fixtures
import pytest
from pyspark.sql import functions as F
from erario.plans import baskets, insights
from erario.sources.tables import read_table


def _commitments_with_pattern(spark):
    """Made-up commitments: cement and bricks are capital spending (4), paper and coffee current (3)."""
    rows = []
    words = {"4": ["cimento", "tijolo", "areia"], "3": ["papel", "cafe", "caneta"]}
    n = 0
    for year in (2021, 2022, 2023):
        for cat, ws in words.items():
            for i in range(40):
                n += 1
                w = ws[i % 3]
                nature = f'{{"codigoTipoClassificador":33,"nomeClassificador":"{cat}.4.90.52","valoresClassificador":["{cat}","4","90","52"]}}'
                prod = f'[{{"id":{i},"nomeProdutoGenerico":"{w} tipo {i % 5}","descricaoProdutoGenerico":"lote de {w}"}}]'
                ug = "A" if cat == "4" else "B"
                issued = f"{year}-03-{1 + i % 20:02d}"
                rows.append(fixtures.empenho(n, ug, "1", "X", issued, None, f"{100 + i}.00", f"[{nature}]", None,
                                             prod, ano=year, codigo=f"NE{n}"))
    return fixtures.commitments_df(spark, rows)


def _counting_reads(spark, column):
    """The made-up commitments, and an accumulator of how often a row's ``column`` was read."""
    reads = spark.sparkContext.accumulator(0)

    def count(text):
        reads.add(1)
        return text

    e = _commitments_with_pattern(spark).localCheckpoint()
    return e.withColumn(column, F.udf(count, "string").asNondeterministic()(column)), reads


def test_segments_scores_follow_cut_points(spark, sf001):
    nf = read_table(spark, sf001, "nota_fiscal")
    seg = insights.customer_segments(nf).collect()
    assert len(seg) == nf.where("data_venda IS NOT NULL").select("id_cliente").distinct().count()
    by_r = sorted(seg, key=lambda r: r.recencia_dias)
    assert all(a.r >= b.r for a, b in zip(by_r, by_r[1:]))
    by_f = sorted(seg, key=lambda r: r.frequencia)
    assert all(a.f <= b.f for a, b in zip(by_f, by_f[1:]))
    assert {r.segmento for r in seg} <= {s for s, *_ in insights.SEGMENT_RULES} | {"outros"}


def _lower_median(xs):
    xs = sorted(xs)
    return xs[math.ceil(0.5 * len(xs)) - 1]


def test_value_anomalies_match_brute_force(spark, sf001):
    out = {r.id: r for r in insights.run_commitment_value_anomalies(spark, sf001).collect()}
    groups = {}
    for r in out.values():
        groups.setdefault((r.codigoug, r.natureza), []).append(math.log(float(r.valor)))
    for r in list(out.values())[:300]:
        xs = groups[(r.codigoug, r.natureza)]
        med = _lower_median(xs)
        mad = _lower_median([abs(x - med) for x in xs])
        assert r.pares_grupo == len(xs)
        assert r.mediana_grupo == pytest.approx(math.exp(med))
        if mad > 0:
            assert r.escore_grupo == pytest.approx((math.log(float(r.valor)) - med) / (1.4826 * mad))


def test_recommendations_are_new_products_ranked_by_confidence(spark, sf001):
    nf, items = read_table(spark, sf001, "nota_fiscal"), read_table(spark, sf001, "item_nota_fiscal")
    recs = baskets.product_recommendations(nf, items, k=3, min_invoices=3).collect()
    bought = {(r.id_cliente, r.id_produto) for r in items.join(nf, "numero_nf").select("id_cliente", "id_produto")
              .distinct().collect()}
    assert recs and all((r.id_cliente, r.id_produto) not in bought for r in recs)
    per = {}
    for r in recs:
        per.setdefault(r.id_cliente, []).append(r)
    for rs in per.values():
        rs.sort(key=lambda r: r.posicao)
        assert [r.posicao for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 3
        assert all(a.confianca >= b.confianca for a, b in zip(rs, rs[1:]))
    # Brute force for one customer: best confidence over their products.
    pairs = {(r.produto_a, r.produto_b): r for r in baskets.product_pair_affinity(items, 3).collect()}
    cust, rs = next(iter(per.items()))
    mine = {p for c, p in bought if c == cust}
    best = {}
    for (a, b), r in pairs.items():
        for src, dst, conf in ((a, b, r.confianca_a_b), (b, a, r.confianca_b_a)):
            if src in mine and dst not in mine:
                best[dst] = max(best.get(dst, 0.0), conf)
    want = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [(r.id_produto, r.confianca) for r in rs] == [(p, pytest.approx(c)) for p, c in want]


def test_customers_meet_only_the_best_rules_of_a_product(spark):
    """Made-up rules: every product leads to all 200 others."""
    rules = spark.range(200).selectExpr("id as origem").crossJoin(spark.range(200).selectExpr("id as id_produto")).where(
        "origem <> id_produto").withColumn("confianca", F.pmod(F.col("origem") * 7 + F.col("id_produto") * 13, F.lit(31)) / 31)
    bought = spark.createDataFrame([(c, p) for c in range(20) for p in range(c, 4 * c + 1, 3)], "id_cliente long, id_produto long")
    met = baskets.rules_per_customer(bought, rules, 5).groupBy("id_cliente", "origem").count().collect()
    products = {c: len(range(c, 4 * c + 1, 3)) for c in range(20)}
    assert len(met) == sum(products.values()) and all(r["count"] == products[r.id_cliente] + 4 for r in met)
