"""Column names and schemas of the claim, dispense and era records."""

from pyspark.sql import types as T

# Raw claim headers as the feed delivers them, paired with the parsed name.
RAW_CLAIM_FIELDS = [
    ("MBR01_MEMBER_NUMBER", "memberNumber"),
    ("CLM09_DATE_OF_SERVICE", "fillDate"),
    ("CLM10_PRODUCT_SERVICE_IDENTIFICATION", "productId"),
    ("CLM11_PRODUCT_SERVICE_NAME", "brandName"),
    ("CLM12_PRODUCT_SERVICE_GENERIC_NAME", "genericName"),
    ("CLM14_DECIMAL_QUANTITY_DISPENSED", "quantity"),
    ("CLM15_DAYS_SUPPLY", "daysSupply"),
    ("CLM27_UNIT_DOSE_INDICATOR", "dosageUnit"),
    ("DRG13_ROUTE_DESCRIPTION", "route"),
    ("DRG14_STRENGTH", "dosageStrength"),
    ("DRG25_DOSAGE_FORM", "doseForm"),
]

RAW_HEADERS = [h for h, _ in RAW_CLAIM_FIELDS]
RAW_COLUMNS = [h.lower() for h in RAW_HEADERS]
RAW_TO_PARSED = {h.lower(): p for h, p in RAW_CLAIM_FIELDS}

MEMBER = "mbr01_member_number"
SERVICE_DATE = "clm09_date_of_service"
PRODUCT = "clm10_product_service_identification"
BRAND = "clm11_product_service_name"
GENERIC = "clm12_product_service_generic_name"
QUANTITY = "clm14_decimal_quantity_dispensed"
DAYS = "clm15_days_supply"
UNIT_DOSE = "clm27_unit_dose_indicator"
ROUTE = "drg13_route_description"
STRENGTH = "drg14_strength"
DOSE_FORM = "drg25_dosage_form"

# Decimal used for quantities: up to three places, as the feed writes them.
QUANTITY_TYPE = T.DecimalType(18, 3)

RAW_CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [
        T.StructField("phr01_pharmacy_number", T.StringType()),
        T.StructField("clm02_fill_number", T.StringType()),
    ]
)

# Descriptors that a dispense takes from the latest claim line of its group.
DESCRIPTORS = ["brandName", "genericName", "dosageStrength", "dosageUnit", "doseForm", "route"]

DISPENSE_COLUMNS = [
    "patientId", "ndc9", "brandName", "genericName", "fillDate", "quantity",
    "daysSupply", "unitsPerDay", "dosageStrength", "dosageUnit", "doseForm", "route",
]

DISPENSE_SCHEMA = T.StructType([
    T.StructField("patientId", T.StringType()),
    T.StructField("ndc9", T.StringType()),
    T.StructField("brandName", T.StringType()),
    T.StructField("genericName", T.StringType()),
    T.StructField("fillDate", T.DateType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("daysSupply", T.LongType()),
    T.StructField("unitsPerDay", T.DoubleType()),
    T.StructField("dosageStrength", T.StringType()),
    T.StructField("dosageUnit", T.LongType()),
    T.StructField("doseForm", T.StringType()),
    T.StructField("route", T.StringType()),
])

# Era columns taken from the latest fill of the group, in output order.
ERA_LATEST = [
    "ndc9", "brandName", "quantity", "daysSupply", "unitsPerDay",
    "dosageStrength", "dosageUnit", "doseForm", "route",
]

ERA_COLUMNS = [
    "patientId", "ndc9", "brandName", "genericName", "quantity", "daysSupply",
    "unitsPerDay", "dosageStrength", "dosageUnit", "doseForm", "route",
    "firstFillDate", "lastFillDate", "cumDaysSupply",
]

# The stored dispense table: lower-case names, text dates, float rate.
STORED_DISPENSE_SCHEMA = T.StructType([
    T.StructField("patientid", T.StringType()),
    T.StructField("ndc9", T.StringType()),
    T.StructField("brandname", T.StringType()),
    T.StructField("genericname", T.StringType()),
    T.StructField("filldate", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("dayssupply", T.LongType()),
    T.StructField("unitsperday", T.FloatType()),
    T.StructField("dosagestrength", T.StringType()),
    T.StructField("dosageunit", T.LongType()),
    T.StructField("doseform", T.StringType()),
    T.StructField("route", T.StringType()),
])

CROSSWALK_SCHEMA = T.StructType([
    T.StructField("member_number", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
])
