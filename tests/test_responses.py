"""Tests for product record exports and mean prices, using synthetic response bodies."""

import json

import pytest

from tests.comparing import assert_rows
from triplake.plans.responses import products
from triplake.sources.literals import create_literal_df
from triplake.storage.tables import Table


def make_page_df(spark, *items):
    body = f'{{"products": [{", ".join(items)}]}}'
    return create_literal_df(spark, [(7, body)], "page_id bigint, body string")


def test_export_preserves_types_nulls_and_literal_formatting(spark, tmp_path):
    items = (
        '{"price": 1.50, "a.b \\"c": {"z": 1e2, "a": "é"}}',
        "3",
        '{"price": null, "Price": 1}',
    )
    exported_df = products.export_product_fields(
        make_page_df(spark, *items), ["price", 'a.b "c'], str(tmp_path / "out")
    )
    assert_rows(exported_df, [(7, 0, "1.50", '{"z":1e2,"a":"é"}'), (7, 2, None, "N/A")])
    content = b"".join(part.read_bytes() for part in (tmp_path / "out").glob("part-*"))
    assert [json.loads(record) for record in content.splitlines()] == [
        {"page_id": 7, "item_index": 0, "price": 1.5, 'a.b "c': {"z": 100, "a": "é"}},
        {"page_id": 7, "item_index": 2, "price": None, 'a.b "c': "N/A"},
    ]


def test_mean_prices_are_exact_and_round_half_away_from_zero(
    spark, tmp_path, namespace
):
    cases = {
        "half": (["1.005"], 1.01),
        "mean of two": (["0.01", "0.02"], 0.02),
        "negative half": (["-1.005"], -1.01),
        "just under": (["0.015", "0", "-0.000000000001"], 0.0),
        "exponent": (["2.5e2", '"1"', "null", "true"], 250.0),
        "huge": (["1e30", "3e30"], 2e30),
        "unpriced": (['"free"'], None),
    }
    items = [
        f'{{"brand": "{brand}", "price": {price}}}'
        for brand, (prices, _) in cases.items()
        for price in prices
    ]
    target = Table(spark, f"{namespace}.means")
    fields = ["title", "price", "brand"]
    means_df = products.write_mean_prices(
        make_page_df(spark, *items), str(tmp_path / "out"), target, fields
    )
    assert_rows(means_df, [(brand, mean) for brand, (_, mean) in cases.items()])


def test_mean_prices_require_brand_and_price_fields(spark, tmp_path):
    with pytest.raises(ValueError, match="need the fields"):
        products.write_mean_prices(
            make_page_df(spark), str(tmp_path), Table(spark, "means"), ["brand"]
        )
