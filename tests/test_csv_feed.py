"""Reading delivered CSV files: encoding, quoting, missing values and headers."""

import pytest

from stockpulse.sources.csv_feed import header_mapping, read_delivery_csv, read_feed_csv


def test_missing_path_is_a_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no order-line files"):
        read_feed_csv(spark, str(tmp_path / "nothing-here"))


def test_latin1_quotes_and_line_breaks(spark, tmp_path):
    path = tmp_path / "feed.csv"
    # Made-up feed file: Latin-1 bytes, doubled quotes, a quoted line break and NA tokens.
    text = 'category_name,product_name,order_item_quantity\n"Café & Tea","Mug ""XL"", blue",3\n' \
           ' Snowshoes ,"two\nlines",NA\nnan,,N/A\n'
    path.write_bytes(text.encode("latin-1"))
    rows = [tuple(r) for r in read_feed_csv(spark, str(path)).collect()]
    assert rows == [("Café & Tea", 'Mug "XL", blue', "3"), (" Snowshoes ", "two\nlines", None), (None, None, None)]


def test_header_collision_is_an_error(spark, tmp_path):
    path = tmp_path / "headers.csv"
    # Made-up delivery header whose names collide after cleaning.
    path.write_text("Order Id,order_id,Sales $\n1,1,2\n")
    with pytest.raises(ValueError, match="collide"):
        header_mapping(spark, str(path)).collect()


def test_windows_line_endings(spark, tmp_path):
    path = tmp_path / "crlf.csv"
    # Made-up feed file written with CRLF line endings.
    path.write_bytes("category_name,order_status\r\nYoga Mats,COMPLETE \r\n,NULL\r\n".encode("latin-1"))
    assert [tuple(r) for r in read_feed_csv(spark, str(path)).collect()] == [("Yoga Mats", "COMPLETE "), (None, None)]


def test_delivery_headers_are_renamed(spark, tmp_path):
    path = tmp_path / "delivery.csv"
    # Made-up delivery with source-system headers.
    path.write_text("Order Item Id,Department  Name,Sales $\n1,Galley,9.5\n", encoding="utf-8")
    df = read_delivery_csv(spark, str(path), encoding="UTF-8")
    assert df.columns == ["order_item_id", "department_name", "sales"] and df.first().sales == "9.5"


def test_malformed_record_fails_or_is_kept(spark, tmp_path):
    path = tmp_path / "bad.csv"
    # Made-up feed file whose second record has an unterminated quote.
    path.write_text('a,b\n1,2\n"3,4\n', encoding="latin-1")
    with pytest.raises(Exception):
        read_feed_csv(spark, str(path)).collect()
    assert read_feed_csv(spark, str(path), mode="PERMISSIVE").count() >= 1
