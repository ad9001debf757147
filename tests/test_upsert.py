import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.operators import upsert as ops
from stockpulse.operators.cleaning import clean_order_export
from stockpulse.plans import upsert as plans
from stockpulse.sources import layers
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(plans.order_upsert(spark, base), plans.ORDER_UPSERT_SQL, base) > 0


def test_rerun_with_same_delivery_changes_nothing(spark, sf0001, scratch_dir):
    from stockpulse.plans.cleaned import order_export_clean, order_lines_clean

    path = f"{scratch_dir}/merged"
    plans.create_versioned_table(spark, order_lines_clean(spark, sf0001), path)
    first = sorted(map(tuple, plans.upsert_delivery(spark, path, order_export_clean(spark, sf0001)).collect()), key=repr)
    second = sorted(map(tuple, plans.upsert_delivery(spark, path, order_export_clean(spark, sf0001)).collect()), key=repr)
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def _version(spark, rows):
    cols = ", ".join(f"{c} {'bigint' if c in ('order_item_id', 'order_id') else 'timestamp_ntz' if c == 'updated_at' else 'date' if c == 'order_date' else 'double' if c in ('order_item_quantity', 'sales', 'order_profit_per_order', 'days_for_shipping_real', 'days_for_shipment_scheduled') else 'string'}" for c in ops.VERSION_COLUMNS)
    return spark.createDataFrame(rows, cols)


def test_export_wins_on_equal_times_and_latest_wins(spark):
    t1, t2 = dt.datetime(2016, 1, 1, 8), dt.datetime(2016, 2, 1, 8)
    # Made-up versions of two order lines.
    base = dict(order_id=1, order_date_dateorders="1/1/2016 8:00", order_date=dt.date(2016, 1, 1), category_name="A",
                department_name="D", product_name="P", order_item_quantity=1.0, sales=1.0, order_profit_per_order=0.1,
                days_for_shipping_real=1.0, days_for_shipment_scheduled=2.0, shipping_mode="Same Day", market="EUR",
                order_country="France")
    def row(item, status, when, origin):
        d = dict(base, order_item_id=item, order_status=status, updated_at=when, origin=origin)
        return tuple(d[c] for c in ops.VERSION_COLUMNS)
    versions = _version(spark, [
        row(10, "PENDING", t1, "lines"), row(10, "COMPLETE", t1, "export"),
        row(11, "PENDING", t2, "lines"), row(11, "CLOSED", t1, "export"), row(11, "CLOSED", t1, "export"),
    ])
    got = {r.order_item_id: (r.order_status, r.origin) for r in ops.latest_versions(versions).collect()}
    assert got == {10: ("COMPLETE", "export"), 11: ("PENDING", "lines")}


def _delivery(spark, rows):
    """A made-up delivery of (line id, status, day of extraction)."""
    raw = [(item, 1, "1/1/2016 8:00", "A", "1", status, "2", dt.datetime(2030, 1, day)) for item, status, day in rows]
    columns = ("order_item_id bigint, order_id bigint, order_date_dateorders string, category_name string, "
               "order_item_quantity string, order_status string, days_for_shipping_real string, extracted_at timestamp_ntz")
    given = spark.createDataFrame(raw, columns)
    missing = [c for c in schema.EXPORT_COLUMNS if c not in (*given.columns, "order_date")]
    return given.select("*", *(F.lit(None).cast("string").alias(c) for c in missing))


def _clean(spark, rows):
    return clean_order_export(_delivery(spark, rows))


def _feed(spark, count):
    """Made-up lines of a feed."""
    clean = _clean(spark, [(item, "PENDING", 1) for item in range(count)])
    return clean.withColumn("ingested_at", F.lit(dt.datetime(2029, 1, 1)).cast("timestamp_ntz"))


def _statuses(rows):
    return {r.order_item_id: r.order_status for r in rows.collect()}


def test_small_deliveries_write_their_own_size_until_they_are_folded_in(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(layers, "MOST_LAYERS", 2)
    table = f"{scratch_dir}/merged"
    plans.create_versioned_table(spark, _feed(spark, 100), table)
    want = dict.fromkeys(range(100), "PENDING")
    for night in range(2, 8):
        items = [night, night + 1, 200 + night]
        merged = plans.upsert_delivery(spark, table, _clean(spark, [(i, f"S{night}", night) for i in items]))
        want |= dict.fromkeys(items, f"S{night}")
        assert _statuses(merged) == want and merged.count() == len(want)
        version = next(layers.versions(spark, table))
        assert len(version["layers"]) <= layers.MOST_LAYERS
        if version["layers"]:
            assert spark.read.parquet(version["layers"][-1]).count() == 3
    bases = {version["path"] for version in layers.versions(spark, table)}
    assert len(bases) == 3


def test_a_write_that_stops_halfway_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/merged"
    plans.create_versioned_table(spark, _feed(spark, 10), table)
    delivery = _clean(spark, [(3, "COMPLETE", 2), (99, "COMPLETE", 2)])

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(layers, "record_version", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            plans.upsert_delivery(spark, table, delivery)
    assert _statuses(plans.read_merged(spark, table)) == dict.fromkeys(range(10), "PENDING")
    want = dict.fromkeys(range(10), "PENDING") | {3: "COMPLETE", 99: "COMPLETE"}
    assert _statuses(plans.upsert_delivery(spark, table, delivery)) == want
    count = len(list(layers.versions(spark, table)))
    assert _statuses(plans.upsert_delivery(spark, table, delivery)) == want
    assert len(list(layers.versions(spark, table))) == count
