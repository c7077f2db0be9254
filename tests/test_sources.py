"""Readers and writers: CSV round trips, versioned publishing, workbook decoding, load fallback."""

import io
import os
import re
import zipfile

import pytest

from custlens.operators.cleaning import clean_orders
from custlens.operators.schemas import PROFILE_SCHEMA
from custlens.sources.delimited import read_delimited, read_text_export, write_delimited
from custlens.sources.exports import ORDERS_SCHEMA
from custlens.sources.published import latest_version, publish, read_published


def test_csv_round_trip_keeps_padding_quotes_and_nulls(spark, tmp_path):
    # Made-up values with padding, quotes, commas, tabs, a line break and non-ASCII letters.
    rows = [(1, "  padded ", 'say "hi", ok'), (2, "", "tab\there"), (3, None, "line\nbreak"), (4, "ñandú", None)]
    df = spark.createDataFrame(rows, "source_row bigint, a string, b string")
    write_delimited(df, str(tmp_path / "out"))
    back = read_delimited(spark, str(tmp_path / "out"), df.schema).orderBy("source_row").collect()
    assert [tuple(r) for r in back] == rows


def test_text_export_nulls_missing_tokens(spark, tmp_path):
    df = spark.createDataFrame([(1, "NA", " NA "), (2, "N/A", "x")], "source_row bigint, a string, b string")
    write_delimited(df, str(tmp_path / "out"))
    back = read_text_export(spark, str(tmp_path / "out"), df.schema).orderBy("source_row").collect()
    assert [tuple(r) for r in back] == [(1, None, " NA "), (2, None, "x")]


def test_published_tables_are_versioned(spark, tmp_path):
    root = str(tmp_path)
    assert read_published(spark, root, "t", "x long") is None
    publish(spark.createDataFrame([(1,)], "x long"), root, "t")
    publish(spark.createDataFrame([(2,), (3,)], "x long"), root, "t")
    # A version whose commit marker was never written stays invisible.
    spark.createDataFrame([(9,)], "x long").write.csv(f"{root}/t/data/v=99999999999999999999-ffffffff")
    assert sorted(r["x"] for r in read_published(spark, root, "t", "x long").collect()) == [2, 3]
    assert latest_version(spark, root, "t").startswith(f"{root}/t/data/v=")


def test_profiles_survive_a_csv_round_trip(spark, sf_small, tmp_path):
    from custlens import jobs
    p = jobs.customer_profiles(spark, sf_small)
    publish(p, str(tmp_path), "customer_profiles")
    back = read_published(spark, str(tmp_path), "customer_profiles", PROFILE_SCHEMA)
    assert back.exceptAll(p).count() == 0 and p.exceptAll(back).count() == 0


def _workbook(rows_xml: str, shared: list[str], settings: str = "", styles: str = "") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   + settings + '<sheets><sheet name="a" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/styles.xml", '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   + styles + "</styleSheet>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="worksheets/first.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/first.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/'
                   '2006/main"><sheetData>' + rows_xml + "</sheetData></worksheet>")
    return buf.getvalue()


def test_batch_run_names_a_missing_export(spark, tmp_path):
    from custlens.plans.batch import read_parquet_exports
    with pytest.raises(FileNotFoundError, match="customers"):
        read_parquet_exports(spark, str(tmp_path))


def test_a_header_that_does_not_match_the_schema_fails(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "source_row bigint, b string")
    write_delimited(df, str(tmp_path / "out"))
    with pytest.raises(Exception):
        read_delimited(spark, str(tmp_path / "out"), "source_row bigint, a string").collect()


@pytest.mark.parametrize("files", [1, 3])
def test_plain_exports_keep_unknown_columns_in_any_order(spark, tmp_path, files):
    # Made-up orders: the second row repeats an id, and two rows lack one.
    rows = [("x", "SO-1", "5", "anna o'neil"), ("N/A", "SO-1", "6", "B"), (" y ", None, "7", None), ("z", "NULL", "8", "C")]
    df = spark.createDataFrame(rows, "note string, order_id string, order_amount string, customer_name string").repartition(1)
    for i, part in enumerate([df] if files == 1 else [df.limit(1), df.offset(1).limit(2), df.offset(3)]):
        write_delimited(part.coalesce(1), str(tmp_path / f"part-{i}"))
    found = clean_orders(read_text_export(spark, str(tmp_path / "part-*"), ORDERS_SCHEMA, others=True))
    assert found.columns[-3:] == ["net_revenue", "note", "customer_name"]
    kept = found.select("order_id", "order_amount", "note", "customer_name").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([("SO-1", 5.0, "x", "Anna O'Neil"), (None, 7.0, " y ", None)], key=str)


def test_published_files_take_the_options_of_their_format(spark, tmp_path):
    folder = publish(spark.range(3), str(tmp_path), "numbers", fmt="parquet", compression="zstd")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
