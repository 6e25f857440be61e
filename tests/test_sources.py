"""Sources and sinks: headered CSV read by column name, staged copies,
exports and catalog tables replaced on rewrite."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsight.plans.delivery_files import (
    LOAD_CSV_DELIVERY_SQL,
    column_counts,
    load_csv_delivery,
    loaded_folder,
)
from claimsight.sources.storage import export_csv, save_table, stage_parquet
from claimsight.sources.tables import read_table
from claimsight.specs import CLAIMS_SCHEMA, SCHEMAS

from comparing import assert_same_rows, data_dir, duck_for

SMALL = data_dir("sf0.001")


def test_csv_columns_are_taken_by_name(spark, tmp_path):
    parquet = read_table(spark, SMALL, "claims")
    shuffled = list(reversed(parquet.columns))
    (
        parquet.select(*[F.col(c).cast("string") for c in shuffled], F.lit("x").alias("Unused"))
        .coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(str(tmp_path / "claims.csv"))
    )
    back = read_table(spark, str(tmp_path), "claims", fmt="csv")
    assert back.schema == CLAIMS_SCHEMA
    # An empty CSV field reads as NULL, so empty texts compare as NULL.
    expect = parquet.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if t.simpleString() == "string" else F.col(c)
          for c, t in ((f.name, f.dataType) for f in CLAIMS_SCHEMA.fields)]
    )
    assert_same_rows(back.collect(), expect.collect())


def test_csv_export_keeps_text_as_delivered(spark, tmp_path):
    df = spark.createDataFrame([(" 14", "Surgery\u00a0", ""), ("7 ", None, "a,b")], "a string, b string, c string")
    back = export_csv(df, str(tmp_path / "x")).collect()
    # Spaces, no-break spaces and commas survive; an empty field reads as NULL.
    assert_same_rows(back, [(" 14", "Surgery\u00a0", None), ("7 ", None, "a,b")])


def test_csv_keeps_line_breaks_and_quotes(spark, tmp_path):
    texts = ['two\nlines', 'two\r\nlines', '\n', 'says "so"', '"', '""', 'a\\', 'a\\"b', ' "x", ', "Surgery\u00a0", "\r", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert_same_rows(export_csv(df, str(tmp_path / "x")).collect(), df.collect())


def _deliver(folder, **changed):
    """Made-up CSV files of all tables; those not given have a header only."""
    for name, schema in SCHEMAS.items():
        text = changed.get(name, ",".join(f.name for f in schema.fields) + "\n")
        (folder / f"{name}.csv").write_bytes(text.encode())


def test_delivery_loads_by_name_and_is_reconciled(spark, tmp_path):
    _deliver(
        tmp_path,
        members='Sex,Extra,MemberID,AgeAtFirstClaim\r\nM,1,7,"80+"\r\n" F",2,8,\r\n"f\r\n""x""",3,9,""\r\n',
        claims='received_at,MemberID,Year,Specialty\n'
        '2024-03-31 01:30:00,7,Y1,"Internal, General"\n2024-03-31T02:30:00+01:00,7,Y1,\n2024-05-01,8,Y1,x\n',
    )
    counts = {(r[0], r[1]): tuple(r)[2:] for r in load_csv_delivery(spark, str(tmp_path)).collect()}
    assert len(counts) == sum(len(s.fields) for s in SCHEMAS.values())
    assert counts["members", "AgeAtFirstClaim"] == (3, 2, 1)
    assert counts["claims", "received_at"] == (3, 0, 2)
    assert counts["claims", "Vendor"] == (3, 3, 0)
    assert counts["days_y2", "MemberID"] == (0, 0, 0)
    folder = loaded_folder(spark, str(tmp_path))
    members = read_table(spark, folder, "members").collect()
    assert_same_rows(members, [(7, "80+", "M"), (8, None, " F"), (9, None, 'f\n"x"')])
    instants = read_table(spark, folder, "claims").select(F.unix_seconds("received_at")).distinct().collect()
    assert sorted(r[0] for r in instants) == [1711848600, 1714521600]


def test_second_load_takes_the_place_of_the_first(spark, tmp_path):
    _deliver(tmp_path, members="MemberID,AgeAtFirstClaim,Sex\n1,0-9,M\n")
    load_csv_delivery(spark, str(tmp_path))
    first = read_table(spark, loaded_folder(spark, str(tmp_path)), "members")
    _deliver(tmp_path, members="MemberID,AgeAtFirstClaim,Sex\n2,0-9,F\n3,0-9,F\n")
    load_csv_delivery(spark, str(tmp_path))
    assert read_table(spark, loaded_folder(spark, str(tmp_path)), "members").count() == 2
    assert [r["MemberID"] for r in first.collect()] == [1]


def test_column_counts_match_reference_sql(spark):
    found = [
        column_counts(read_table(spark, data_dir("odd"), name), name) for name in SCHEMAS
    ]
    empty_is_null = LOAD_CSV_DELIVERY_SQL.replace(", '')", ", NULL)")
    expected = duck_for(data_dir("odd")).sql(empty_is_null).fetchall()
    assert_same_rows([r for df in found for r in df.collect()], expected)


def test_staging_again_keeps_an_unread_copy(spark, tmp_path):
    first = stage_parquet(spark.range(10), str(tmp_path / "copy"))
    assert stage_parquet(spark.range(3), str(tmp_path / "copy")).count() == 3
    assert first.count() == 10


def test_save_table_replaces_contents(spark, tmp_path):
    save_table(spark.range(10), "claimsight_test_table", str(tmp_path / "t"))
    again = save_table(spark.range(4), "claimsight_test_table", str(tmp_path / "t"))
    assert again.count() == 4
    assert spark.table("claimsight_test_table").count() == 4
