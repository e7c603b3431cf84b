"""Explicit schemas for tables that are streamed, appended to or parsed from text."""

RAW_ORDER_LINES_SCHEMA = (
    "order_id bigint, created_at string, customer_name string, product string, sku string, "
    "quantity string, price string, total string"
)
TYPED_ORDER_LINES_SCHEMA = (
    "order_id bigint, created_at timestamp_ntz, customer_name string, product string, sku string, "
    "quantity double, price decimal(18,2), total decimal(18,2)"
)
STORED_ORDER_LINES_SCHEMA = f"page_id bigint, order_pos int, item_pos int, {TYPED_ORDER_LINES_SCHEMA}, loaded_at timestamp_ntz"
ORDER_LINE_COLUMNS = (
    "order_id",
    "created_at",
    "customer_name",
    "product",
    "sku",
    "quantity",
    "price",
    "total",
)

ORDER_PAGES_SCHEMA = "page_id bigint, fetch_id bigint, page_no int, fetched_at timestamp_ntz, status_code int, body string"
LIST_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, body string"

# Schema of one order in a page's JSON body. Loosely typed fields are read as strings and parsed downstream.
CUSTOMER_SCHEMA = "struct<first_name: string, last_name: string>"
ORDER_HEADER_FIELDS = (
    f"id: string, created_at: string, total_price: string, customer: {CUSTOMER_SCHEMA}"
)
LINE_ITEM_SCHEMA = "struct<name: string, sku: string, quantity: string, price: string>"
ORDER_DOCUMENT_SCHEMA = (
    f"struct<{ORDER_HEADER_FIELDS}, line_items: array<{LINE_ITEM_SCHEMA}>>"
)
