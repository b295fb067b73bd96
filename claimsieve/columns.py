"""Column names, types and groups for the claim attributes."""

ROW_ID = "row_id"
LABEL = "fraud"
CLASSES = (0, 1)
IS_LABELLED = "fraud IN (0, 1)"

# Raw schema of the claim attributes, in column order.
ATTRIBUTE_TYPES = {
    "region": "string",
    "state": "string",
    "area": "string",
    "city": "string",
    "consumer_profile": "string",
    "product_category": "string",
    "product_type": "string",
    "ac_1001_issue": "int",
    "ac_1002_issue": "int",
    "ac_1003_issue": "int",
    "tv_2001_issue": "int",
    "tv_2002_issue": "int",
    "tv_2003_issue": "int",
    "claim_value": "double",
    "service_centre": "int",
    "product_age": "int",
    "purchased_from": "string",
    "call_details": "double",
    "purpose": "string",
}
LABELLED_TYPES = {**ATTRIBUTE_TYPES, LABEL: "int"}

ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
ATTRIBUTES_AND_LABEL = tuple(LABELLED_TYPES)
ISSUE_COLUMNS = tuple(name for name in ATTRIBUTES if name.endswith("_issue"))
NUMERIC_ATTRIBUTES = ("claim_value", "service_centre", "product_age", "call_details")
CATEGORICAL_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if name not in NUMERIC_ATTRIBUTES
)

DERIVED_FEATURES = (
    "claim_value_category",
    "product_age_category",
    "service_centre_risk",
    "region_product",
    "claim_product_ratio",
)
DERIVED_CATEGORIES = ("claim_value_category", "product_age_category", "region_product")
