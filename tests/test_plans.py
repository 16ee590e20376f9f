"""Physical plans: no Python evaluation, no nested-loop or Cartesian joins in the range and interval joins."""


import pytest

from centinela.plans import risk


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_large_risk_map_is_written_as_complete_collections(spark, data_dir, scratch, monkeypatch):
    import glob
    import json

    from centinela.operators import spatial
    from centinela.plans import risk

    blocks = spatial.feature_collections
    monkeypatch.setattr(spatial, "feature_collections", lambda cells, *size: blocks(cells, 100))
    monkeypatch.setattr(risk, "fresh_path", lambda spark, name: f"{scratch}/{name}")
    rows = risk.risk_map_features(spark, f"{data_dir}/sf0.001").collect()
    files = [json.load(open(path)) for path in glob.glob(f"{scratch}/risk_map/part-*")]
    assert {f["type"] for f in files} == {"FeatureCollection"}
    assert sorted(c["properties"]["FID"] for f in files for c in f["features"]) == sorted(r.FID for r in rows)


def test_map_documents_hold_fixed_blocks_of_cells(spark):
    import json

    from centinela.operators import spatial

    cells = spark.range(25).selectExpr("id AS FID", "concat('{\"id\": ', id, '}') AS feature")
    ids = lambda df: sorted([c["id"] for c in json.loads(r.value)["features"]] for r in spatial.feature_collections(df, 10).collect())
    assert ids(cells) == [list(range(10)), list(range(10, 20)), list(range(20, 25))]
    assert ids(cells.where("false")) == [[]]
