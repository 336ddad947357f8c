"""Input table schemas. Raw values are ingested as strings and cast by the job that owns their parsing rules.

Each table's first column is an ID that follows source order, so "first" always means the lowest ID.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
BINARY = BinaryType()
BOOLEAN = BooleanType()


def build_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema from column names, using ``StringType`` unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


# The 16 columns of a warehouse order report, in file order.
ORDER_REPORT_COLUMNS = (
    "marketplace",
    "order_date",
    "order_number",
    "item_upc",
    "item_name",
    "ordered_quantity",
    "order_status",
    "customer_name",
    "shipping_city",
    "shipping_postcode",
    "packing_date",
    "delivery_date",
    "scheduled_date",
    "unit_price",
    "dispatch_date",
    "discount_value",
)

# Columns of a marketplace shop's order export. Timestamps end in _at, numeric columns in _amt or _qty.
SHOP_ORDER_COLUMNS = (
    "order_number",
    "order_status",
    "cancel_reason",
    "return_status",
    "tracking_number",
    "shipping_option",
    "handover",
    "ship_by_at",
    "shipment_arranged_at",
    "created_at",
    "paid_at",
    "payment_method",
    "parent_sku",
    "product_name",
    "sku",
    "variation",
    "list_price_amt",
    "deal_price_amt",
    "ordered_qty",
    "returned_qty",
    "buyer_paid_amt",
    "discount_amt",
    "seller_discount_amt",
    "platform_discount_amt",
    "product_weight",
    "order_items_qty",
    "total_weight",
    "warehouse_name",
    "seller_voucher_amt",
    "coin_cashback_amt",
    "platform_voucher_amt",
    "bundle_deal",
    "bundle_platform_amt",
    "bundle_seller_amt",
    "coin_offset_amt",
    "card_discount_amt",
    "buyer_shipping_amt",
    "shipping_rebate_amt",
    "return_shipping_amt",
    "payment_amt",
    "shipping_estimate_amt",
    "buyer_note",
    "seller_note",
    "buyer_username",
    "recipient_name",
    "phone",
    "shipping_address",
    "city",
    "province",
    "completed_at",
)

# ERP dimensions below the order date, from the top of the hierarchy down, and the ERP measures.
ERP_DIMENSIONS = (
    "level1",
    "level2",
    "customer_state",
    "customer_city",
    "customer_name",
    "customer_entity",
    "salesperson",
    "order_ref",
    "order_status",
    "item_name",
)
ERP_MEASURES = (
    "qty_ordered",
    "qty_to_deliver",
    "qty_delivered",
    "qty_to_invoice",
    "qty_invoiced",
)

# Columns of a distributor's sheet.
DISTRIBUTOR_COLUMNS = (
    "distributor",
    "sale_date",
    "customer_name",
    "store_type",
    "item_name",
    "salesman",
    "supervisor",
    "city",
    "total",
)

# Columns of the video marketplace's daily order export.
VIDEO_ORDER_COLUMNS = (
    "order_number",
    "order_status",
    "sku",
    "product_name",
    "city",
    "province",
    "buyer_note",
    "quantity",
    "returned_quantity",
    "unit_price",
    "discount_value",
    "created_time",
    "shipped_time",
    "delivered_time",
    "cancelled_time",
)

PRODUCT_COLUMNS = (
    "brand",
    "category",
    "sub_category",
    "variant_name",
    "product_name",
    "item_type",
)
CHANNEL_COLUMNS = ("channel_group", "channel", "sub_channel")

INPUT_SCHEMAS = {
    "order_reports": build_schema(
        "row_id",
        "file_name",
        "landed_at",
        *ORDER_REPORT_COLUMNS,
        row_id=LONG,
        landed_at=TIME,
    ),
    "shop_orders": build_schema(
        "row_id",
        "shop",
        "file_name",
        "exported_ts",
        *SHOP_ORDER_COLUMNS,
        row_id=LONG,
        exported_ts=TIME,
    ),
    "video_orders": build_schema(
        "row_id",
        "shop",
        "file_name",
        "fetched_at",
        *VIDEO_ORDER_COLUMNS,
        row_id=LONG,
        fetched_at=TIME,
    ),
    "erp_lines": build_schema(
        "row_id",
        "ordered_at",
        *ERP_DIMENSIONS,
        "team",
        *ERP_MEASURES,
        row_id=LONG,
        ordered_at=TIME,
        **dict.fromkeys(ERP_MEASURES, DOUBLE),
    ),
    "erp_orders": build_schema(
        "row_id",
        "order_ref",
        "created_at",
        "customer_name",
        "address",
        "total",
        "invoice_status",
        "effective_at",
        "payment_terms",
        "salesperson",
        "order_status",
        row_id=LONG,
        created_at=TIME,
        total=DOUBLE,
        effective_at=TIME,
    ),
    "ledger_rows": build_schema(
        "row_id",
        "sheet",
        "created_on",
        "sent_on",
        "so_number",
        "do_number",
        "return_number",
        "sales_type",
        "customer_name",
        "city",
        "item_name",
        "quantity",
        "price",
        row_id=LONG,
    ),
    "distributor_rows": build_schema(
        "row_id",
        "edition",
        "source_file",
        "sheet_name",
        *DISTRIBUTOR_COLUMNS,
        row_id=LONG,
    ),
    "export_lines": build_schema(
        "line_id", "feed", "account", "file_name", "line_text", line_id=LONG
    ),
    "product_master": build_schema(
        "row_id", "item_name", *PRODUCT_COLUMNS, row_id=LONG
    ),
    "master_sheets": build_schema(
        "row_id",
        "sheet",
        "sales_type",
        "sub_sales_type",
        *CHANNEL_COLUMNS,
        "postcode",
        "city",
        "province",
        "region_name",
        "standard_city",
        row_id=LONG,
    ),
    "customer_master": build_schema(
        "row_id",
        "customer_name",
        "customer_state",
        "customer_city",
        "address",
        row_id=LONG,
    ),
    "stored_files": build_schema(
        "file_id",
        "dataset",
        "folder",
        "file_name",
        "size_bytes",
        "modified_at",
        "row_total",
        "payload",
        file_id=LONG,
        size_bytes=LONG,
        modified_at=TIME,
        row_total=LONG,
        payload=BINARY,
    ),
    "run_counts": build_schema(
        "row_id",
        "folder",
        "noted_at",
        "file_name",
        "row_total",
        row_id=LONG,
        noted_at=TIME,
        row_total=LONG,
    ),
    "report_mails": build_schema(
        "mail_id",
        "message_key",
        "received_at",
        "sender",
        "subject",
        "body_html",
        "attachments",
        mail_id=LONG,
        received_at=TIME,
        attachments=ArrayType(build_schema("file_name", "payload", payload=BINARY)),
    ),
}
