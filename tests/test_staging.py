import fixtures
from pyspark.sql import functions as F

from erario.plans import staging


def test_validation_reasons(spark):
    # Made-up broken JSON texts, one per kind of failure.
    bad = {
        1: ("[{", "malformed"), 2: ("", "malformed"), 3: ("null", "not_array"), 4: ('{"a":1}', "not_array"),
        5: ("[{'a':1}]", "malformed"), 9: ('[{"a":1}] x', "malformed"), 10: ('[{"a":1}],[', "malformed"),
        11: ('[{"a":1}],[{"a":2}]', "malformed"), 6: ('[{"a":1}, 3]', "not_object"), 7: ("  ", "malformed"),
    }
    rows = [fixtures.empenho(i, "010", "1", "A", "2024-01-01", None, "1.00", text) for i, (text, _) in bad.items()]
    rows.append(fixtures.empenho(8, "010", "1", "A", "2024-01-01", None, "1.00", "[]", None, '[{"id":1}]'))
    df = fixtures.commitments_df(spark, rows)
    got = {(r.id, r.coluna): r.problema for r in staging.validate_commitment_json(df).collect()}
    assert got == {(i, "classificadores"): p for i, (_, p) in bad.items()}


def test_stage_quarantines_invalid_rows(spark, scratch):
    rows = fixtures.commitments_rows() + [fixtures.empenho(9, "010", "1", "A", "2024-01-01", None, "1.00", "[{")]
    out = staging.stage_parsed_commitments(spark, fixtures.commitments_df(spark, rows), scratch)
    assert sorted(r.id for r in out.select("id").collect()) == [1, 2, 3, 4, 5, 6]
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert [r.id for r in q.select("id").collect()] == [9]
    assert out.columns == staging.STAGED_COLUMNS
    two = out.where(F.col("id") == 2).first()
    assert two.codigocredor == fixtures.CPF and two.data_contabilizacao is None and str(two.data_emissao) == "2024-02-29"


def test_merge_replaces_adds_and_is_idempotent(spark, scratch):
    rows = fixtures.commitments_rows()
    base = fixtures.commitments_df(spark, rows[:4])
    staging.stage_parsed_commitments(spark, base, scratch)
    changed = list(rows[3])
    changed[6] = "Outro Nome"
    batch = fixtures.commitments_df(spark, [tuple(changed)] + rows[4:])
    assert staging.merge_commitment_batch(spark, scratch, batch) == 3
    assert staging.merge_commitment_batch(spark, scratch, batch) == 0
    out = {r.id: r for r in staging.read_staged(spark, scratch).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[4].nomecredor == "Outro Nome"


def test_merge_empties_a_year_and_quarantines_once(spark, scratch):
    rows = [fixtures.empenho(i, "010", "1", "A", f"{y}-01-01", None, "1.00", "[]") for i, y in ((1, 2021), (2, 2022))]
    staging.stage_parsed_commitments(spark, fixtures.commitments_df(spark, rows), scratch)
    moved = fixtures.empenho(1, "010", "1", "A", "2022-01-01", None, "1.00", "[]")
    # Deliberately broken JSON.
    broken = fixtures.empenho(3, "010", "1", "A", "2022-01-01", None, "1.00", "[{")
    batch = fixtures.commitments_df(spark, [moved, broken])
    assert [staging.merge_commitment_batch(spark, scratch, batch) for _ in range(3)] == [1, 0, 0]
    assert sorted((r.id, r.ano) for r in staging.read_staged(spark, scratch).collect()) == [(1, 2022), (2, 2022)]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_merge_of_valid_rows_parses_the_batch_once(spark, scratch, monkeypatch):
    """Only invalid rows make the merge go through the batch again."""
    rows = [fixtures.empenho(i, "010", "1", "A", "2024-01-01", None, "1.00", "[]") for i in (1, 2)]
    staging.stage_parsed_commitments(spark, fixtures.commitments_df(spark, rows[:1]), scratch)
    monkeypatch.delattr(staging, "split_valid")
    assert staging.merge_commitment_batch(spark, scratch, fixtures.commitments_df(spark, rows)) == 1
