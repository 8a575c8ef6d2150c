"""The retail star schema: four dimensions, the sales fact table, and their input feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from tillhouse.schema import FeedSpec, Field, PartitionSpec, TableSpec

MONEY_TYPE = "decimal(12,2)"
EMAIL_SUFFIX = "@example.com"

# Last day of the latest closed month: the default as-of date for reports and models.
REPORTING_DAY = date(2026, 2, 28)


def shop_email(suffix: str = EMAIL_SUFFIX) -> Column:
    """Build a shop's email address by appending the domain `suffix` to its unmodified `shop_id`."""
    return concat(col("shop_id"), lit(suffix))


PRODUCTS = TableSpec(
    "products",
    (
        Field("product_code"),
        Field("product_name"),
        Field("product_description"),
        Field("product_category"),
        Field("product_price", MONEY_TYPE),
        Field("product_colour"),
        Field("product_quantity", "int"),
    ),
    primary_key="product_code",
)

# A single delivery fits an int, but cumulative stock can overflow, so the warehouse uses bigint.
CATALOGUE = PRODUCTS.with_type("product_quantity", "bigint")

CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("customer_name"),
        Field("customer_postal", max_length=15),
        Field("customer_email"),
        Field("customer_phone", "bigint"),
        Field("birth_date", "date"),
        Field("customer_gender"),
        Field("membership_type"),
        Field("status"),
    ),
    primary_key="customer_id",
    identity=True,
)

SHOPS = TableSpec(
    "shops",
    (
        Field("shop_id", max_length=20),
        Field("shop_name"),
        Field("shop_address"),
        Field("shop_city"),
        Field("shop_state"),
        Field("shop_country"),
        Field("shop_postcode", max_length=15),
        Field("shop_phone", "bigint"),
        Field("shop_email", max_length=30),
    ),
    primary_key="shop_id",
)

STAFF = TableSpec(
    "staff",
    (
        Field("staff_id", "bigint"),
        Field("shop_id", max_length=20),
        Field("staff_name"),
        Field("email_address"),
        Field("gender"),
        Field("date_of_birth", "date"),
        Field("date_of_joining", "date"),
        Field("job_title"),
        Field("salary", MONEY_TYPE),
        Field("status"),
    ),
    primary_key="staff_id",
    identity=True,
    parents=(SHOPS,),
)

SALES = TableSpec(
    "shop_sales",
    (
        Field("sales_id", "bigint"),
        Field("sales_date", "timestamp_ntz", required=False),
        Field("product_code", required=False),
        Field("quantity", "int", required=False),
        Field("customer_id", "bigint", required=False),
        Field("staff_id", "bigint", required=False),
        Field("shop_id", required=False, max_length=20),
    ),
    primary_key="sales_id",
    identity=True,
    parents=(PRODUCTS, CUSTOMERS, STAFF, SHOPS),
    split=PartitionSpec.by_month("segment", "sales_date", in_order=True),
)

# Warehouse tables in dependency order, parents before children.
STAR_SCHEMA = (CATALOGUE, CUSTOMERS, SHOPS, STAFF, SALES)

# Restock line items, with one `batch_no` per delivery. In a warehouse, this is the staging table.
DELIVERIES = TableSpec(
    "new_products",
    (
        Field("line_id", "bigint"),
        Field("batch_no", "int"),
        Field("staged_at", "timestamp_ntz"),
        *PRODUCTS.fields,
    ),
    primary_key="line_id",
)

PRODUCT_EDITS = TableSpec(
    "product_edits",
    (
        Field("edit_id", "bigint"),
        Field("edited_at", "timestamp_ntz"),
        Field("product_code", required=False),
        Field("product_description", required=False),
    ),
    primary_key="edit_id",
)

PRODUCT_FEED = FeedSpec("product_feed", PRODUCTS)
CUSTOMER_FEED = FeedSpec("customer_feed", CUSTOMERS)
SHOP_FEED = FeedSpec("shop_feed", SHOPS, derived={"shop_email": shop_email})
STAFF_FEED = FeedSpec("staff_feed", STAFF)
SALES_FEED = FeedSpec("sales_feed", SALES, typed=("customer_id", "staff_id"))

# In load order.
FEEDS = (PRODUCT_FEED, CUSTOMER_FEED, SHOP_FEED, STAFF_FEED, SALES_FEED)
