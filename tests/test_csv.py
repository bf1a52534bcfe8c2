"""Headed CSV in and out."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from umbral.plans.loading import load_payout_files
from umbral.schema import EARNINGS_COLUMNS, EARNINGS_SCHEMA
from umbral.sources.csv_io import (
    MalformedAmountError,
    UnknownColumnError,
    read_earnings_csv,
    write_report_csv,
)
from umbral.sources.earnings_store import read_stored, write_earnings_table


def _write(path, header, lines):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(",".join(line) + "\n")


def test_columns_bound_by_name_and_missing_tokens(spark, scratch):
    header = ["period", "earner_uuid", "gross_monthly_income", "tips_amount", "iva_withheld"]
    _write(f"{scratch}/in", header, [["2026-03", "e1", "100.5", "NA", ""], ["2026-03", "e2", "NaN", "N/A", "NULL"]])
    rows = {r["earner_uuid"]: r for r in read_earnings_csv(spark, f"{scratch}/in").collect()}
    assert read_earnings_csv(spark, f"{scratch}/in").columns == EARNINGS_COLUMNS
    assert rows["e1"]["period"] == "2026-03"
    assert rows["e1"]["gross_monthly_income"] == D("100.50")
    assert rows["e1"]["tips_amount"] is None and rows["e1"]["iva_withheld"] is None
    assert rows["e2"]["gross_monthly_income"] is None
    assert rows["e1"]["vehicle_category"] is None


def test_quoted_text_comes_back_unchanged(spark, scratch):
    odd = 'A "b", c\nd'  # made up: a category with quotes, a comma and a line break
    _write(f"{scratch}/in", ["earner_uuid", "vehicle_category"], [["e1", '"A ""b"", c\nd"'], ["e2", "B"]])
    assert {r["earner_uuid"]: r["vehicle_category"] for r in read_earnings_csv(spark, f"{scratch}/in").collect()} == {"e1": odd, "e2": "B"}


def test_unknown_column_fails(spark, scratch):
    _write(f"{scratch}/in", ["earner_uuid", "surprise"], [["e1", "x"]])
    with pytest.raises(UnknownColumnError):
        read_earnings_csv(spark, f"{scratch}/in")


def test_malformed_amount_fails(spark, scratch):
    _write(f"{scratch}/in", ["earner_uuid", "gross_monthly_income"], [["e1", "abc"]])
    with pytest.raises(MalformedAmountError):
        read_earnings_csv(spark, f"{scratch}/in")


def test_export_plain_decimals_and_header_only(spark, scratch):
    df = spark.createDataFrame([("e1", D("12345678.50")), ("e2", None)], "earner_uuid string, amount decimal(18,2)")
    write_report_csv(df, f"{scratch}/out")
    text = "".join(open(f"{scratch}/out/{f}").read() for f in sorted(os.listdir(f"{scratch}/out")) if f.endswith(".csv"))
    assert "12345678.50" in text and "E7" not in text
    assert text.splitlines()[0] == "earner_uuid,amount"
    write_report_csv(df.limit(0), f"{scratch}/empty")
    parts = [f for f in os.listdir(f"{scratch}/empty") if f.endswith(".csv")]
    assert [open(f"{scratch}/empty/{p}").read() for p in parts] == ["earner_uuid,amount\n"]


def test_each_file_is_bound_by_its_own_header_and_loaded_once(spark, scratch):
    os.makedirs(f"{scratch}/in/late files")
    # Made-up deliveries: reordered and missing columns, a bad amount, an unknown column, a header alone.
    files = {
        "a.csv": 'earner_uuid,period,vehicle_category,gross_monthly_income\n e1 ,2026-03,"B, ""x""\ny",100\ne2,2026-03,A,"1,5"\n',
        "late files/b 1.csv": "gross_monthly_income,earner_uuid,period\n7.005,e3,\n7.005,e3,\n",
        "c.csv": "earner_uuid,note\ne4,x\n",
        "d.csv": "earner_uuid\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(text)
    write_earnings_table(spark.createDataFrame([], EARNINGS_SCHEMA), f"{scratch}/t")
    for _ in range(2):
        load_payout_files(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/s", f"{scratch}/q")
        rows = read_stored(spark, f"{scratch}/t").select("source_file", "earner_uuid", "period", "vehicle_category", "gross_monthly_income").collect()
        b = ("b 1.csv", "e3", None, None, D("7.01"))
        assert sorted(map(tuple, rows)) == [("a.csv", " e1 ", "2026-03", 'B, "x"\ny', D("100.00")), b, b]
    rejected = spark.read.parquet(f"{scratch}/q/rejected_files").collect()
    assert [tuple(r) for r in rejected] == [("c.csv", ["note"])]
    bad = spark.read.option("basePath", f"{scratch}/q").parquet(f"{scratch}/q/batch=*").collect()
    assert [(r["file_name"], r["invalid_columns"]) for r in bad] == [("a.csv", ["gross_monthly_income"])]
