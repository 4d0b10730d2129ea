"""Column functions on small hand-built values, including odd ones."""

import base64
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from landfall.functions import (
    entity_from_path,
    money_is_valid,
    parse_money,
    parse_short_date,
    short_date_is_valid,
    standardize_text,
)
from landfall.functions.notices import decode_notice, encode_notice


def _eval(spark, values, *exprs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return df.select("v", *exprs).collect()


def test_short_dates(spark):
    rows = _eval(
        spark,
        ["01-01-68", "01-01-69", "3-1-26", "29-02-00", "", None, "31-02-26", "03-10-1998", "2026-06-30",
         " 03-01-26", "03-01-26\n", "1-13-26", "00-01-26", "29-02-01"],
        parse_short_date("v").alias("d"),
        short_date_is_valid("v").alias("ok"),
    )
    got = {r["v"]: (r["d"], r["ok"]) for r in rows}
    assert got["01-01-68"] == (dt.date(2068, 1, 1), True)
    assert got["01-01-69"] == (dt.date(1969, 1, 1), True)
    assert got["3-1-26"] == (dt.date(2026, 1, 3), True)
    assert got["29-02-00"] == (dt.date(2000, 2, 29), True)
    assert got[""] == (None, True)
    assert got[None] == (None, None)
    for bad in ["31-02-26", "03-10-1998", "2026-06-30", " 03-01-26", "03-01-26\n", "1-13-26", "00-01-26", "29-02-01"]:
        assert got[bad] == (None, False), bad


def test_short_dates_are_valid_exactly_if_they_parse(spark):
    texts = [f"{d}-{m}-{y}" for d in [*range(33), "01", "09", "001"] for m in [*range(14), "02", "012"] for y in ("00", "23", "24", "99", "7")]
    found = _eval(spark, texts, short_date_is_valid("v"), parse_short_date("v").isNotNull())
    assert all(tuple(r)[-2] == tuple(r)[-1] for r in found) and len({tuple(r)[-1] for r in found}) == 2


def test_money(spark):
    rows = _eval(
        spark,
        ["0.30000000000000004", "1.0000000005", "21", "NaN", "nan", "n/a", "12,50", "", " 1.5", "1e-7", ".5", "-2.5E3",
         "123456789012345678901234567890.5", "38.970000000000006", None],
        parse_money("v").alias("m"),
        money_is_valid("v").alias("ok"),
    )
    got = {r["v"]: (r["m"], r["ok"]) for r in rows}
    assert got["0.30000000000000004"] == (Decimal("0.300000000"), True)
    assert got["1.0000000005"] == (Decimal("1.000000001"), True)
    assert got["21"] == (Decimal("21.000000000"), True)
    assert got["NaN"] == (None, True) and got["nan"] == (None, True)
    assert got["1e-7"] == (Decimal("1.00E-7"), True)
    assert got["-2.5E3"] == (Decimal("-2500.000000000"), True)
    assert got["38.970000000000006"] == (Decimal("38.970000000"), True)
    for bad in ["n/a", "12,50", "", " 1.5", "123456789012345678901234567890.5"]:
        assert got[bad] == (None, False), bad
    assert got[None] == (None, None)


def test_standardize_text(spark):
    rows = _eval(
        spark,
        ["\ta b ", " straße ", "é", "   ", "　x\n", None, "Mixed Case"],
        standardize_text("v").alias("s"),
        standardize_text(standardize_text("v")).alias("twice"),
    )
    got = {r["v"]: r["s"] for r in rows}
    assert got["\ta b "] == "A B"
    assert got[" straße "] == "STRASSE"
    assert got["é"] == "É"
    assert got["   "] == ""
    assert got["　x\n"] == "X"
    assert got[None] is None
    assert all(r["s"] == r["twice"] for r in rows)


def test_entity_from_path(spark):
    rows = _eval(
        spark,
        ["oracle/orders_app/customers/2026/06/30/customers_20260630.parquet", "a_b/customers.parquet",
         "returns_20260601.parquet", "x/Orders_1.parquet"],
        entity_from_path("v").alias("e"),
    )
    got = {r["v"]: r["e"] for r in rows}
    assert got["oracle/orders_app/customers/2026/06/30/customers_20260630.parquet"] == "customers"
    assert got["a_b/customers.parquet"] == "customers.parquet"
    assert got["returns_20260601.parquet"] == "returns"
    assert got["x/Orders_1.parquet"] == "Orders"


def test_notice_round_trip_and_decoding(spark):
    import base64

    def b64(text: bytes) -> str:
        return base64.b64encode(text).decode()

    values = [
        b64(b'{"table_name":"orders_raw","status":"SUCCESS","rows_loaded":12}'),
        b64(b'{"rows_loaded":"12","status":"SUCCESS","table_name":"orders_raw","extra":1}'),
        b64(b"42"),
        b64(b"null"),
        b64(b"{bad"),
        b64(b"{} x"),
        b64(b'{"a":NaN}'),
        b64(b"\xff\xfe"),
        "!!",
        "abc",
        b64(b'{"rows_loaded":12.5,"table_name":7}'),
    ]
    rows = _eval(spark, values, decode_notice("v").alias("d"))
    out = [r["d"] for r in rows]
    assert (out[0]["status"], out[0]["table_name"], out[0]["load_status"], out[0]["rows_loaded"]) == (
        "SUCCESS", "orders_raw", "SUCCESS", 12,
    )
    assert out[1]["status"] == "SUCCESS" and out[1]["rows_loaded"] is None and out[1]["table_name"] == "orders_raw"
    assert out[2]["status"] == "SUCCESS" and out[2]["table_name"] is None
    assert out[3]["status"] == "SUCCESS"
    assert [(o["status"], o["reason"]) for o in out[4:7]] == [("IGNORED", "json")] * 3
    assert (out[7]["status"], out[7]["reason"]) == ("IGNORED", "utf8")
    assert [(o["status"], o["reason"]) for o in out[8:10]] == [("IGNORED", "base64")] * 2
    assert out[10]["rows_loaded"] is None and out[10]["table_name"] is None

    df = spark.createDataFrame([("orders_raw", 5)], "t string, n long")
    payload, data = encode_notice(F.col("t"), F.lit("SUCCESS"), F.col("n"))
    back = df.select(decode_notice(data).alias("d")).collect()[0]["d"]
    assert (back["status"], back["table_name"], back["load_status"], back["rows_loaded"]) == (
        "SUCCESS", "orders_raw", "SUCCESS", 5,
    )


def test_decode_rejects_text_after_the_value(spark):
    texts = ["{}]", '{"table_name":"orders_raw"}] trailing', "{}}", "{} x", '{},"b":1']
    values = [base64.b64encode(t.encode()).decode() for t in texts]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.d.reason for r in df.select(decode_notice("v").alias("d")).collect()} == {"json"}
