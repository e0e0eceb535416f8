"""Landing-line parsing: quotes, surplus and missing fields, header binding and charsets.

Every line below is made up for the test.
"""

from __future__ import annotations

import pytest

from lakeops.plans import landing
from lakeops.sources import landing as src
from lakeops.sources import people as people_src


def _lines(spark, rows):
    data = [(f, n, t.encode(enc)) for f, n, t, enc in rows]
    return spark.createDataFrame(data, "file_name string, line_no long, line binary")


def test_quoted_fields_surplus_and_numbers(spark):
    landing_df = _lines(spark, [
        ("landing/products/p.csv", 1, "product_id,product_name,supplier_id,category_id,quantity_per_unit,"
                                      "unit_price,units_in_stock", "utf-8"),
        ("landing/products/p.csv", 2, '1,"Box, large",2,3,"say ""hi""", 9.80 ,13', "utf-8"),
        ("landing/products/p.csv", 3, "x,,2,3,,N/A,1.5", "utf-8"),
    ])
    rows = landing.retail_tables(landing_df)["products"].orderBy("quantity_per_unit").collect()
    assert rows[0].product_id is None and rows[0].product_name is None and rows[0].unit_price is None
    assert rows[0].units_in_stock is None
    assert (rows[1].product_id, rows[1].product_name, rows[1].quantity_per_unit, rows[1].unit_price) == (
        1, "Box, large", 'say hi', 9.8)


def test_positional_binding_takes_the_seventh_field(spark):
    header = ("order_id,customer_id,employee_id,order_date,required_date,shipped_date,ship_via,freight,"
              "ship_name,ship_address,ship_city,ship_region,ship_postal_code,ship_country")
    landing_df = _lines(spark, [
        ("landing/orders/o.csv", 1, header, "latin-1"),
        ("landing/orders/o.csv", 2, "7,CU1,5,2024-02-05,2024-03-04,2024-02-20,3,9.5,Señora,Calle,Lima,,1,Perú",
         "latin-1"),
    ])
    pos = landing.orders_positional(landing_df).collect()[0]
    assert (pos.order_id, pos.customer_id, pos.ship_country) == (7, None, "3")
    named = landing.orders_by_name(landing_df).collect()[0]
    assert (named.customer_id, named.ship_name, named.ship_country, named.ship_via) == ("CU1", "Señora", "Perú", 3)
    assert str(named.order_date) == "2024-02-05"


def test_by_name_binding_follows_each_files_header(spark):
    landing_df = _lines(spark, [
        ("landing/order_details/a.csv", 1, "order_id,product_id,unit_price,quantity,discount", "utf-8"),
        ("landing/order_details/a.csv", 2, "1,2,3.5,4,0.1", "utf-8"),
        ("landing/order_details/b.csv", 1, "quantity,order_id", "utf-8"),
        ("landing/order_details/b.csv", 2, "6.5,9", "utf-8"),
    ])
    rows = {r.order_id: r for r in src.read_delimited(
        landing_df, src.FolderSpec("order_details"), landing.RETAIL_SCHEMAS["order_details"], by_name=True).collect()}
    assert rows[1].quantity == 4.0 and rows[9].quantity == 6.5 and rows[9].product_id is None


def test_order_quantity_profile_hand_cases(spark):
    lines = [("landing/order_details/d.csv", 1, "order_id,product_id,unit_price,quantity,discount", "utf-8")]
    n = 2
    for order, qty, count in ((1, "13", 6), (2, "13", 5), (3, "12", 6)):
        for _ in range(count):
            lines.append(("landing/order_details/d.csv", n, f"{order},1,1.0,{qty},", "utf-8"))
            n += 1
    out = landing.order_quantity_profile(landing.order_details_positional(_lines(spark, lines))).collect()
    assert [tuple(r) for r in out] == [(1, 6, 13.0, 78.0, 13.0)]


def test_characters_and_people_text(spark):
    landing_df = _lines(spark, [
        ("landing/characters/c.txt", 1, "Ana Peña,  42 ,F", "utf-8"),
        ("landing/characters/c.txt", 2, "Luis,\tx,M", "utf-8"),
        ("landing/characters/c.txt", 3, "Solo", "utf-8"),
        ("landing/people/p.psv", 1, "id|name|phone|email|hire_date|age|salary|company_id", "utf-8"),
        ("landing/people/p.psv", 2, "1| Ana ||a@x|2001-01-01| 30 |N/A|3|extra", "utf-8"),
    ])
    chars = people_src.characters(landing_df).collect()
    assert [tuple(r) for r in chars] == [("Ana Peña", 42, "F"), ("Luis", None, "M"), ("Solo", None, None)]
    text = people_src.people_text(landing_df).collect()[0]
    assert (text.name, text.phone, text.age, text.company_id) == (" Ana ", None, " 30 ", "3")
    typed = people_src.people(landing_df).collect()[0]
    assert (typed.age, typed.salary) == (30, None)


def test_manifest_counts_bytes(spark):
    landing_df = _lines(spark, [("landing/x/a.csv", 1, "ñ", "utf-8"), ("landing/x/a.csv", 2, "ab", "utf-8")])
    row = landing.landing_file_manifest(landing_df).collect()[0]
    assert (row.lines, row.bytes, row.max_line_no) == (2, 4, 2)


def test_load_report_counts_header_only_files(spark):
    landing_df = _lines(spark, [
        ("landing/categories/a.csv", 1, "category_id,category_name,description", "utf-8"),
        ("landing/categories/a.csv", 2, "1,Drinks,Cold", "utf-8"),
        ("landing/categories/a.csv", 3, ",Empty,No id", "utf-8"),
        ("landing/categories/b.csv", 1, "category_id,category_name,description", "utf-8"),
    ])
    report = {r.table_name: (r.files, r.rows, r.null_keys) for r in landing.landing_load(landing_df).collect()}
    assert report["categories"] == (2, 2, 1)
    assert report["orders"] == (0, 0, 0)


@pytest.mark.parametrize("ending", [b"\n", b"\r\n"])
def test_landing_lines_from_files_round_trip(spark, tmp_path, ending):
    import os

    import pandas as pd

    from lakeops.sources.files import landing_lines_from_files
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    frame = pd.read_parquet(os.path.join(root, "landing_lines.parquet")).sort_values(["file_name", "line_no"])
    for i, (name, part) in enumerate(frame.groupby("file_name")):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        body = ending.join(bytes(x) for x in part.line)
        path.write_bytes(body + (ending if i % 2 == 0 else b""))
    read = landing_lines_from_files(spark, str(tmp_path), line_end=ending.decode())
    got = sorted((r.file_name, r.line_no, bytes(r.line)) for r in read.collect())
    expected = sorted((f, int(n), bytes(x)) for f, n, x in zip(frame.file_name, frame.line_no, frame.line))
    assert got == expected
    from_files = landing.orders_by_name(read).collect()
    from_table = landing.orders_by_name(spark.read.parquet(os.path.join(root, "landing_lines.parquet"))).collect()
    assert sorted(from_files, key=repr) == sorted(from_table, key=repr)
