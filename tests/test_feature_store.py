"""Stored feature groups: joined without moving their rows, replaced by a rerun,
and equal to the feature matrix where both have a row."""

from __future__ import annotations

from claimsight.plans import feature_store, features

from comparing import assert_same_rows, data_dir

SMALL = data_dir("sf0.001")


def test_stored_groups_join_without_a_shuffle(spark):
    feature_store.save_feature_groups(spark, SMALL, buckets=8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tables = [spark.table(name) for name in feature_store.PERIODIC]
        joined = tables[0].join(tables[1], feature_store.KEYS).join(tables[2], feature_store.KEYS)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        wide = feature_store.stored_features(spark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Keys and demographics are shuffled, the wide claim features are not: no
    # exchange lies on the way from their scan up to the join.
    lines = wide.splitlines()
    scan = next(i for i, line in enumerate(lines) if "claim_features[" in line and "no_Claims" in line)
    depth = lines[scan].index("FileScan")
    for line in reversed(lines[:scan]):
        at = len(line) - len(line.lstrip(" :+-"))
        if at < depth:
            depth = at
            assert "Exchange" not in line
        if "Join" in line and at == depth:
            break


def test_store_agrees_with_the_matrix_and_is_replaced(spark):
    feature_store.member_year_feature_store(spark, data_dir("sf0.01")).count()
    store = feature_store.member_year_feature_store(spark, SMALL)
    matrix = features.feature_matrix(spark, SMALL).withColumnsRenamed({"MemberID_mm": "MemberID", "YEAR_mm": "Year"})
    common = store.select("MemberID", "Year").intersect(matrix.select("MemberID", "Year"))
    assert common.count() > 0
    columns = ["MemberID", "Year", "features"]
    a = store.join(common, ["MemberID", "Year"]).select(*columns).collect()
    b = {(r["MemberID"], r["Year"]): tuple(r) for r in matrix.join(common, ["MemberID", "Year"]).select(*columns).collect()}
    assert_same_rows(a, list(b.values()))
