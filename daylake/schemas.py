"""Schemas of the raw tables the library loads and reads."""

from pyspark.sql import types as T

# Column names of the mobile app event export, in file order.
APP_EVENT_COLUMNS = [
    "App_ID", "Event_Time", "Install_Time", "Event_Name", "Event_Value",
    "Event_Revenue", "Event_Revenue_Currency", "Device_ID", "Advertising_ID",
    "Customer_User_ID", "Platform", "OS_Version", "App_Version", "Device_Model",
    "Country_Code", "City", "IP", "Is_LAT", "User_Agent",
]

# The app event export is loaded as text: every export column is a string.
APP_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in APP_EVENT_COLUMNS])

# Header line an app event CSV export must start with.
APP_EVENT_HEADER = ",".join(APP_EVENT_COLUMNS)

# Load-date partition column of the CSV raw table and of the JSON raw table.
CSV_LOAD_DATE_COL = "data_atualizacao"
JSON_LOAD_DATE_COL = "DATA_ATUALIZACAO"

INVOICE_ITEM = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("sku", T.StringType()),
    T.StructField("tax", T.StructType([
        T.StructField("icms_rate", T.DoubleType()),
        T.StructField("icms_value", T.DoubleType()),
    ])),
    T.StructField("total", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
])

INVOICE_PAYMENT = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("installments", T.LongType()),
    T.StructField("method", T.StringType()),
])

INVOICE_CUSTOMER = T.StructType([
    T.StructField("document", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("loyalty_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Invoice detail export, fields in name order as JSON inference yields them.
INVOICE_SCHEMA = T.StructType([
    T.StructField("access_key", T.StringType()),
    T.StructField("customer", INVOICE_CUSTOMER),
    T.StructField("discount_total", T.DoubleType()),
    T.StructField("issued_at", T.StringType()),
    T.StructField("items", T.ArrayType(INVOICE_ITEM)),
    T.StructField("number", T.LongType()),
    T.StructField("payments", T.ArrayType(INVOICE_PAYMENT)),
    T.StructField("series", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("updated_at", T.StringType()),
])

INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]

# Loyalty member documents as the document store serves them.
MEMBER_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("loyalty_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phones", T.ArrayType(T.StringType())),
    T.StructField("address", T.StructType([
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.StringType()),
    ])),
    T.StructField("opt_ins", T.StructType([
        T.StructField("email", T.BooleanType()),
        T.StructField("sms", T.BooleanType()),
        T.StructField("push", T.BooleanType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Cluster step states after which a step no longer changes (exact spelling).
TERMINAL_STEP_STATES = ["FAILED", "CANCELLED", "INTERRUPTED", "COMPLETED"]

# Environments a run may target (exact spelling).
ENVIRONMENTS = ["dev", "hlg", "prd"]

# The raw app event table: the export columns plus the load-date partition.
APP_EVENT_TABLE_SCHEMA = T.StructType(APP_EVENT_SCHEMA.fields + [T.StructField(CSV_LOAD_DATE_COL, T.DateType())])
