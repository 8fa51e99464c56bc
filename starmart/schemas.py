"""Declared schemas of the raw zone and of the landing log, as DDL column lists.

Raw records arrive as JSON: ids and counts are integers, money is a double,
dates and timestamps are strings.  Every read of the raw zone goes through
these schemas so that a bad file never changes a column's type.
"""

from functools import lru_cache

from pyspark.sql import types as T

CUSTOMER_RECORDS = (
    "customer_id bigint, customer_uuid string, first_name string, last_name string, "
    "email string, phone string, date_of_birth string, registration_date string, "
    "country string, country_code string, city string, address string, postal_code string, "
    "customer_segment string, customer_lifetime_value double, preferred_payment_method string, "
    "is_active boolean, last_login_date string, total_orders bigint, total_spent double, "
    "created_at string, updated_at string, source_file string"
)

PRODUCT_RECORDS = (
    "product_id bigint, product_uuid string, product_name string, sku string, upc string, "
    "category string, subcategory string, brand string, description string, price double, "
    "cost_price double, margin double, inventory_level bigint, total_value double, "
    "supplier_name string, supplier_country string, weight double, dimensions string, "
    "color string, material string, product_rating double, review_count bigint, "
    "is_active boolean, is_discontinued boolean, created_at string, last_updated string, "
    "warranty_months bigint, return_policy_days bigint, source_file string"
)

ORDER_ITEM = (
    "product_id bigint, product_name string, category string, subcategory string, "
    "brand string, unit_price double, quantity bigint, discount_percentage double, "
    "line_total double"
)

ORDER_RECORDS = (
    "order_id bigint, order_uuid string, customer_id bigint, customer_segment string, "
    "order_date string, order_status string, payment_status string, payment_method string, "
    "shipping_method string, shipping_cost double, discount_percentage double, "
    "discount_amount double, tax_rate double, tax_amount double, subtotal double, "
    "total_amount double, fulfillment_date string, delivery_date string, "
    "tracking_number string, delivery_address string, delivery_city string, "
    "delivery_country string, delivery_postal_code string, "
    "order_items array<struct<product_id:bigint,product_name:string,category:string,"
    "subcategory:string,brand:string,unit_price:double,quantity:bigint,"
    "discount_percentage:double,line_total:double>>, "
    "created_at string, updated_at string, source_file string"
)

PAYMENT_METADATA = (
    "ip_address string, user_agent string, device_type string, browser string"
)

PAYMENT_RECORDS = (
    "payment_id bigint, payment_uuid string, order_id bigint, customer_id bigint, "
    "customer_segment string, payment_method string, payment_status string, "
    "payment_gateway string, payment_date string, payment_time string, currency_code string, "
    "order_amount double, transaction_fee_rate double, transaction_fee double, "
    "net_amount double, fraud_score double, chargeback_amount double, chargeback_date string, "
    "chargeback_reason string, payment_reference string, "
    "payment_metadata struct<ip_address:string,user_agent:string,device_type:string,browser:string>, "
    "created_at string, updated_at string, source_file string"
)

LANDING_LOG = (
    "file_path string, entity string, run_number bigint, landed_at timestamp_ntz, "
    "record_count bigint, byte_size bigint"
)

# Raw table name, declared schema, id column and uuid column of each entity.
ENTITIES = {
    "customers": ("customer_records", CUSTOMER_RECORDS, "customer_id", "customer_uuid"),
    "products": ("product_records", PRODUCT_RECORDS, "product_id", "product_uuid"),
    "orders": ("order_records", ORDER_RECORDS, "order_id", "order_uuid"),
    "payments": ("payment_records", PAYMENT_RECORDS, "payment_id", "payment_uuid"),
}

RAW_DDL = {table: ddl for table, ddl, _, _ in ENTITIES.values()}
RAW_DDL["landing_log"] = LANDING_LOG


@lru_cache(maxsize=None)
def struct(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType (needs an active session)."""
    return T.StructType.fromDDL(ddl)


def raw_schema(table: str) -> T.StructType:
    return struct(RAW_DDL[table])


def without_source(schema: T.StructType) -> T.StructType:
    """The record fields proper, without the landing path column."""
    return T.StructType([f for f in schema.fields if f.name != "source_file"])
