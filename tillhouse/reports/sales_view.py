"""The denormalized sales view: each sale with its customer, product, staff, shop and amount.

All four dimensions are inner joined, so unmatched sales are dropped and a duplicate product code
or shop id produces multiple rows per sale. The shop is where the sale was made, not the staff
member's home shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillhouse.operators.constraints import with_orphan_flags
from tillhouse.operators.joins import fits_broadcast, hint_hash_join
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES, SHOPS, STAFF
from tillhouse.session import materialize
from tillhouse.sources import Source, Warehouse, read

VIEW_NAME = "vw_sales"

_VIEW_COLUMNS = (
    "sales_id",
    "sales_date",
    "customer_name",
    "product_code",
    "product_description",
    "quantity",
    "quantity * product_price AS total_amount",
    "staff_name",
    "shop_name",
)

# Join shops before staff so that the staff table's `shop_id` is not used as the join key. Join
# products last to avoid shuffling their long descriptions with the fact table.
_JOIN_ORDER = (CUSTOMERS, SHOPS, STAFF, PRODUCTS)

_LOOKUP_COLUMNS = {
    CUSTOMERS.name: ["customer_name"],
    SHOPS.name: ["shop_name"],
    STAFF.name: ["staff_name"],
    PRODUCTS.name: ["product_description", "product_price"],
}

# Number of sales, lowest ids first, that the preview initially joins per requested row.
PROBED_SALES_PER_ROW = 100


def build_sales_view(
    spark: SparkSession,
    source: Source,
    sales: DataFrame | None = None,
    hash_joins: bool = False,
) -> DataFrame:
    """Build the view, with exact decimal amounts, from `sales` or else the source's fact table.

    Broadcast dimensions are joined last so that their string columns are never shuffled. With
    `hash_joins`, the other dimensions use hash joins, which leaves memory for a downstream sort.
    """
    sales = read(spark, source, SALES) if sales is None else sales
    shuffle_dims, broadcast_dims = [], []
    for spec in _JOIN_ORDER:
        dim = read(spark, source, spec).select(
            spec.primary_key, *_LOOKUP_COLUMNS[spec.name]
        )
        if fits_broadcast(dim):
            broadcast_dims.append((broadcast(dim), spec.primary_key))
        else:
            shuffle_dims.append(
                (hint_hash_join(dim) if hash_joins else dim, spec.primary_key)
            )
    for dim, join_key in shuffle_dims + broadcast_dims:
        sales = sales.join(dim, join_key)
    return sales.selectExpr(*_VIEW_COLUMNS)


def enrich_sales(
    spark: SparkSession, source: Source, sales: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the view rows for `sales` and, separately, the unmatched sales.

    A dimension row with a null name does not count as a match.
    """
    name_columns = ("customer_name", "shop_name", "staff_name", "product_name")
    valid_dims = {
        spec.name: read(spark, source, spec).filter(col(name_column).isNotNull())
        for spec, name_column in zip(_JOIN_ORDER, name_columns)
    }
    flagged_sales = with_orphan_flags(
        sales, {spec: valid_dims[spec.name] for spec in _JOIN_ORDER}
    )
    is_unmatched = " OR ".join(
        f"{d.primary_key} IS NULL OR lacks_{d.name}" for d in _JOIN_ORDER
    )
    return build_sales_view(spark, valid_dims, sales), flagged_sales.filter(
        is_unmatched
    ).select(sales.columns)


def publish_sales_view(warehouse: Warehouse) -> DataFrame:
    """Define `vw_sales` in the warehouse's database and return it as a DataFrame."""
    joins = (f"JOIN {{database}}.{d.name} USING ({d.primary_key})" for d in _JOIN_ORDER)
    query = f"SELECT {', '.join(_VIEW_COLUMNS)} FROM {{database}}.{SALES.name} {' '.join(joins)}"
    return warehouse.define_view(VIEW_NAME, query)


def publish_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish `vw_sales` in the warehouse `source` without loading data, and return its rows.

    The warehouse persists the definition, so other sessions and later applications can query the
    view by name. It always reflects the current contents of the underlying tables.
    """
    if not isinstance(source, Warehouse):
        raise ValueError("A lasting view needs a warehouse to live in")
    return cast_amount_to_double(publish_sales_view(source))


def cast_amount_to_double(view: DataFrame) -> DataFrame:
    """Cast the view's `total_amount` column to double."""
    return view.withColumn("total_amount", view["total_amount"].cast("double"))


def sales_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Register `vw_sales` as a temporary view and return all of its rows."""
    build_sales_view(spark, source).createOrReplaceTempView(VIEW_NAME)
    return cast_amount_to_double(spark.table(VIEW_NAME))


def sales_preview(spark: SparkSession, source: Source, rows: int = 10) -> DataFrame:
    """Return the first rows of the sales view, ordered by `sales_id`.

    The sales with the lowest ids are joined first, which is nearly always enough and avoids
    shuffling the fact table. If that yields too few rows, the full fact table is joined instead.
    """
    order_by = ["sales_id", "product_description", "total_amount", "shop_name"]
    earliest_sales = (
        read(spark, source, SALES)
        .orderBy("sales_id")
        .limit(rows * PROBED_SALES_PER_ROW)
    )
    preview = materialize(
        build_sales_view(spark, source, earliest_sales).orderBy(order_by).limit(rows)
    )
    view = preview if preview.count() == rows else build_sales_view(spark, source)
    return cast_amount_to_double(view.orderBy(order_by).limit(rows))
