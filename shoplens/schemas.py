"""Declared schemas of the shop tables (no schema inference at read time)."""

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customerNumber", T.LongType()),
        T.StructField("customerName", T.StringType()),
        T.StructField("contactFirstName", T.StringType()),
        T.StructField("contactLastName", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("addressLine1", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("creditLimit", T.DoubleType()),
        T.StructField("customerSegment", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("productCode", T.StringType()),
        T.StructField("productName", T.StringType()),
        T.StructField("productCategory", T.StringType()),
        T.StructField("quantityInStock", T.IntegerType()),
        T.StructField("buyPrice", T.DoubleType()),
        T.StructField("MSRP", T.DoubleType()),
    ]
)

# The seven business columns of an order, in table order.
ORDER_COLUMNS = [
    "orderNumber",
    "orderDate",
    "requiredDate",
    "status",
    "customerNumber",
    "totalAmount",
    "paymentMethod",
]

ORDERS = T.StructType(
    [
        T.StructField("orderNumber", T.LongType()),
        T.StructField("orderDate", T.DateType()),
        T.StructField("requiredDate", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("customerNumber", T.LongType()),
        T.StructField("totalAmount", T.DoubleType()),
        T.StructField("paymentMethod", T.StringType()),
        T.StructField("ingestedAt", T.TimestampType()),
    ]
)

# An order as it appears in a landed CSV file: the seven business columns only.
ORDER_RECORD = T.StructType([f for f in ORDERS.fields if f.name in ORDER_COLUMNS])

ORDER_LINES = T.StructType(
    [
        T.StructField("orderNumber", T.LongType()),
        T.StructField("orderLineNumber", T.IntegerType()),
        T.StructField("productCode", T.StringType()),
        T.StructField("quantityOrdered", T.IntegerType()),
        T.StructField("priceEach", T.DoubleType()),
        T.StructField("ingestedAt", T.TimestampType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_lines": ORDER_LINES,
    "landing_lines": LANDING_LINES,
}

# Header line of a landed order CSV file.
LANDING_HEADER = ",".join(ORDER_COLUMNS)
