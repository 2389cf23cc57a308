"""Declared schemas of the sales tables, so that reads never infer types from the data."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_UPLOADS = T.StructType([
    T.StructField("Invoice_ID", T.StringType()),
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Invoice_Date", T.StringType()),
    T.StructField("SKU_ID", T.StringType()),
    T.StructField("Product_Category", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Unit_Price", T.StringType()),
    T.StructField("Total_Revenue", T.StringType()),
    T.StructField("Payment_Terms", T.StringType()),
    T.StructField("Upload_ID", T.LongType()),
    T.StructField("Uploaded_At", T.TimestampNTZType()),
])

# The nine columns that make up one invoice line as exported; two uploaded rows are the
# same line when all nine are equal.
INVOICE_LINE_COLUMNS = [f.name for f in INVOICE_UPLOADS.fields[:9]]

UPLOAD_LOG = T.StructType([
    T.StructField("Upload_ID", T.LongType()),
    T.StructField("Uploaded_At", T.TimestampNTZType()),
    T.StructField("File_Name", T.StringType()),
    T.StructField("Uploaded_By", T.StringType()),
    T.StructField("Source", T.StringType()),
])

SKU_CATALOG = T.StructType([
    T.StructField("SKU_ID", T.StringType()),
    T.StructField("Product_Name", T.StringType()),
    T.StructField("Product_Category", T.StringType()),
    T.StructField("List_Price", T.DecimalType(12, 2)),
])

ORDER_LINES = T.StructType([
    T.StructField("Order_ID", T.LongType()),
    T.StructField("Line_No", T.IntegerType()),
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Order_Date", T.DateType()),
    T.StructField("SKU_ID", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
])

POS_RECEIPTS = T.StructType([
    T.StructField("Receipt_No", T.LongType()),
    T.StructField("Store", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Item", T.StringType()),
    T.StructField("Value", T.StringType()),
])

TABLES = {
    "invoice_uploads": INVOICE_UPLOADS,
    "upload_log": UPLOAD_LOG,
    "sku_catalog": SKU_CATALOG,
    "order_lines": ORDER_LINES,
    "pos_receipts": POS_RECEIPTS,
}
