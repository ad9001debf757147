import datetime as dt

import pytest

from stockpulse import schema
from stockpulse.operators import quality
from stockpulse.operators.cleaning import clean_order_lines
from stockpulse.plans import ingest as plans
from stockpulse.plans import load
from tests.oracle import assert_same_rows

QUERIES = [
    ("order_ingest", plans.order_ingest, plans.ORDER_INGEST_SQL),
    ("order_export_ingest", plans.order_export_ingest, plans.ORDER_EXPORT_INGEST_SQL),
    ("load_reconciliation", plans.load_reconciliation, plans.LOAD_RECONCILIATION_SQL),
    ("required_columns", plans.required_columns, plans.REQUIRED_COLUMNS_SQL),
    ("null_profile", plans.null_profile, plans.NULL_PROFILE_SQL),
    ("negative_check", plans.negative_check, plans.NEGATIVE_CHECK_SQL),
    ("coercion_report", plans.coercion_report, plans.COERCION_REPORT_SQL),
    ("duplicate_keys", plans.duplicate_keys, plans.DUPLICATE_KEYS_SQL),
    ("dataset_summary", plans.dataset_summary, plans.DATASET_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, base), sql, base)
    assert n > 0


RAW_COLUMNS = [
    "order_id", "order_item_quantity", "order_date_dateorders", "category_name", "days_for_shipping_real",
    "days_for_shipment_scheduled", "order_status", "sales", "order_profit_per_order",
]


def raw_rows(spark, rows, columns=RAW_COLUMNS):
    # Made-up order lines for the test.
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'order_id' else 'string'}" for c in columns))


GOOD = (7301, "2", "11/30/2016 18:25", "Camp Stoves", "6", "2", "PENDING", "58.5", "-4.75")


def test_valid_row_passes(spark):
    metrics = load.validate_feed(raw_rows(spark, [GOOD]))
    assert metrics.rows == 1 and all(v == 0 for v in metrics.negative_counts.values())


def test_missing_columns_are_all_named(spark):
    cols = [c for c in RAW_COLUMNS if c not in ("order_date_dateorders", "order_status")]
    df = raw_rows(spark, [tuple(v for c, v in zip(RAW_COLUMNS, GOOD) if c in cols)], cols)
    with pytest.raises(ValueError, match="missing required columns: order_date_dateorders, order_status"):
        load.validate_feed(df)


@pytest.mark.parametrize("column,value", [("order_item_quantity", " -0.5"), ("days_for_shipping_real", "-31.0")])
def test_negative_values_fail_before_writing(spark, scratch_dir, column, value):
    row = tuple(value if c == column else v for c, v in zip(RAW_COLUMNS, GOOD))
    target = f"{scratch_dir}/fact"
    with pytest.raises(ValueError, match="negative values"):
        plans.ingest_order_lines(spark, raw_rows(spark, [GOOD, row]), target)
    import os

    assert not os.path.exists(target)


def test_bad_number_becomes_null_and_row_stays(spark):
    row = tuple("2 boxes" if c == "order_item_quantity" else v for c, v in zip(RAW_COLUMNS, GOOD))
    out = clean_order_lines(raw_rows(spark, [GOOD, row])).collect()
    assert len(out) == 2
    assert sorted([r.order_item_quantity for r in out], key=lambda v: (v is None, v)) == [2.0, None]


def test_text_is_stripped_and_nan_is_null(spark):
    rows = [
        tuple("  Camp Stoves \t" if c == "category_name" else v for c, v in zip(RAW_COLUMNS, GOOD)),
        tuple(" Camp Stoves" if c == "category_name" else v for c, v in zip(RAW_COLUMNS, GOOD)),
        tuple("nan" if c == "category_name" else v for c, v in zip(RAW_COLUMNS, GOOD)),
        tuple("Trail  Shoes" if c == "category_name" else v for c, v in zip(RAW_COLUMNS, GOOD)),
    ]
    out = [r.category_name for r in clean_order_lines(raw_rows(spark, rows)).collect()]
    assert out == ["Camp Stoves", "Camp Stoves", None, "Trail  Shoes"]


@pytest.mark.parametrize(
    "text,day",
    [
        ("1/15/2018 0:00", dt.date(2018, 1, 15)),
        ("12/3/2016 7:04:00", dt.date(2016, 12, 3)),
        (" 2/29/2016 1:00", dt.date(2016, 2, 29)),
        ("2/30/2016 1:00", None),
        ("2016-07-03 19:57", None),
        ("00/00/0000 0:00", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_order_day_from_leading_date(spark, text, day):
    row = tuple(text if c == "order_date_dateorders" else v for c, v in zip(RAW_COLUMNS, GOOD))
    assert clean_order_lines(raw_rows(spark, [row])).first().order_date == day


@pytest.mark.parametrize("text,value", [("3", 3.0), (" 3.0", 3.0), ("-2.5", -2.5), ("1O", None), ("NaN", None),
                                        ("N/A", None), ("", None), ("1d", None), ("Infinity", None), ("two", None)])
def test_number_rule(spark, text, value):
    row = tuple(text if c == "sales" else v for c, v in zip(RAW_COLUMNS, GOOD))
    assert clean_order_lines(raw_rows(spark, [row])).first().sales == value


def test_rerun_leaves_the_same_table(spark, sf0001, scratch_dir):
    from stockpulse.sources.tables import read_table

    raw = read_table(spark, sf0001, "order_lines")
    target = f"{scratch_dir}/fact"
    plans.ingest_order_lines(spark, raw, target)
    first = sorted(map(tuple, plans.read_fact_table(spark, target).collect()), key=repr)
    result = plans.ingest_order_lines(spark, raw, target)
    second = sorted(map(tuple, plans.read_fact_table(spark, target).collect()), key=repr)
    assert first == second
    assert result.reconciliation.first()["match"]


def test_strict_negative_check_raises_for_first_column(spark):
    rows = [tuple("-1" if c in ("days_for_shipping_real", "order_item_quantity") else v for c, v in zip(RAW_COLUMNS, GOOD))]
    report = quality.negative_check(clean_order_lines(raw_rows(spark, rows))).collect()
    with pytest.raises(ValueError, match="order_item_quantity"):
        quality.require_non_negative(report)


def test_required_columns_report(spark):
    df = raw_rows(spark, [GOOD])
    rows = {r.column_name: r.present for r in quality.required_columns(spark, df.drop("sales")).collect()}
    assert rows == {c: c != "sales" for c in schema.REQUIRED_COLUMNS}
