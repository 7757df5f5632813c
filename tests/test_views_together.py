"""Test published views that share sales scans when read in a single query."""

from datetime import date

from tests.support import make_product, rows, make_sale, sorted_rows, make_star, store
from tillroll.plans.load import replace_tables
from tillroll.plans.views import publish

BROADCAST_STORES_ONLY_CONF = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


def test_shared_scans_preserve_duplicate_keys_and_nulls(spark, warehouse):
    sales = [
        make_sale(quantity=2, currency_code="USD"),
        make_sale(quantity=3, currency_code=None),
        make_sale(order_date=None, quantity=None, currency_code=None),
        make_sale(product_key=None),
        make_sale(store_key=None, order_number=2),
        make_sale(store_key=9, customer_key=None),
        # This synthetic amount overflows 64 bits. Its store key is unmatched, so monthly views must not evaluate it.
        make_sale(store_key=9, product_key=2, quantity=2_000_000_000),
    ]
    products = [
        make_product(),
        make_product(category=None),
        make_product(category="Garden", unit_price_usd=None),
        make_product(product_key=2, unit_price_usd="$9,000,000,000.00"),
    ]
    stores = [store(), store(), store(country=None, state="Online")]
    replace_tables(
        make_star(spark, sales, products=products, stores=stores).tables(), warehouse
    )
    database = publish(warehouse, "repeated")
    january = date(2020, 1, 1)

    def collect_revenue(view, *columns):
        revenue_df = (
            spark.table(f"{database}.{view}")
            .dropna(subset="month_start")
            .select(*columns, "revenue_usd")
        )
        return set(sorted_rows(revenue_df))

    monthly_df = spark.table(f"{database}.v_month_on_month_revenue")
    assert rows(monthly_df, "month_start", "revenue_usd") == [
        (None, None),
        (january, 30),
    ]
    assert collect_revenue("v_category_yoy_growth", "category") == {
        ("Kitchen", 15),
        (None, 15),
        ("Garden", None),
    }
    assert collect_revenue("v_online_vs_physical_monthly", "channel") == {
        ("Online", 10),
        ("Physical", 20),
    }
    assert collect_revenue("v_fx_revenue_monthly", "country", "currency_code") == {
        ("North", "USD", 8),
        ("North", None, 12),
        (None, "USD", 4),
        (None, None, 6),
    }
    assert spark.table(f"{database}.sales_enriched").count() == 27
    assert rows(spark.table(f"{database}.v_customer_repeat_rate")) == [(1, 0, 0)]
