"""Tests for CSV ingestion. All files, including the malformed ones, are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from housebook.operators.file_checks import audit_files, infer_types
from housebook.sources.csv_export import read_escaped_csv, select_register_columns
from tests.awkward import build_csv_text, make_file_records, encode_utf16le_with_bom
from tests.support import create_df, make_house, get_physical_plan, to_tuples

CSV_TEXT = 'region,house_id\r\n"Юг, ""край""\r\nи 🏠",1\r\n'
EXPECTED_RECORD = ("1", 'Юг, "край"\r\nи 🏠')


def create_files_df(spark, *contents):
    return create_df(spark, make_file_records(list(contents)), "house_files")


CSV_TEXT_STRATEGY = st.text('a,""\r\n\n Ċ\u0a00🏠', max_size=60)


def test_type_inference_uses_all_values(spark):
    text = "house_id,b,c,d,e,f\n1985,1985,1985,1,, 1\n-1990,1990.0,—,3000000000,,NaN\n"
    types_df = infer_types(
        create_files_df(spark, encode_utf16le_with_bom(text))
    ).orderBy("column_position")
    expected = ["int", "double", "string", "bigint", "string", "double"]
    assert [row.data_type for row in types_df.collect()] == expected


def test_audit_reports_issues_per_file(spark):
    all_columns_csv = encode_utf16le_with_bom(
        build_csv_text([make_house()]) + "1\n" + "," * 12
    )
    missing_columns_csv = b"\xfe\xff" + build_csv_text(
        [], [n for n in make_house() if n not in ("square", "address")]
    ).encode("utf-16-be")
    assert sorted(
        to_tuples(
            audit_files(
                create_files_df(
                    spark,
                    all_columns_csv,
                    missing_columns_csv,
                    all_columns_csv,
                    b"",
                    b"abc",
                )
            )
        )
    ) == [
        (1, "LE", "ok", 3, 1, 1, "", None),
        (2, "BE", "missing_required", 0, 0, 0, "address,square", None),
        (3, "LE", "ok", 3, 1, 1, "", 1),
        (4, "none", "empty", 0, 0, 0, None, None),
        (5, "none", "unreadable", 0, 0, 0, None, None),
    ]


def test_read_escaped_csv_infers_schema_when_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "house_id;square;wear\n1;2.5;—\n".encode("utf-16-le")
    )
    df = read_escaped_csv(
        spark, str(tmp_path), encoding="UTF-16LE", sep=";", infer_schema=True
    )
    assert df.dtypes == [("house_id", "int"), ("square", "double"), ("wear", "string")]
    assert to_tuples(select_register_columns(df).select("house_id", "region")) == [
        ("1", None)
    ]


def test_read_escaped_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(encode_utf16le_with_bom("house_id,region\n1,Юг\n"))
    (tmp_path / "b.csv").write_bytes(encode_utf16le_with_bom("region,house_id\nЮг,1\n"))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_escaped_csv(spark, str(tmp_path)).collect()
