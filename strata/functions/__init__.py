"""Column expressions for cleansing extract values (see ``cleanse``)."""

from strata.functions.cleanse import (
    COUNTRY_ALIASES, CRM_GENDER_CODES, ERP_GENDER_CODES, MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES, UNKNOWN, category_of_key, decode, decode_crm_gender,
    decode_erp_gender, decode_marital_status, decode_product_line, default_to,
    derive_price, first_known, fold_key, int_to_date, normalise_country, null_after,
    number_of_key, remove_chars, repair_sales, strip_prefix, strip_spaces, trim_upper,
)

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER_CODES", "ERP_GENDER_CODES", "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES", "UNKNOWN", "category_of_key", "decode", "decode_crm_gender",
    "decode_erp_gender", "decode_marital_status", "decode_product_line", "default_to",
    "derive_price", "first_known", "fold_key", "int_to_date", "normalise_country", "null_after",
    "number_of_key", "remove_chars", "repair_sales", "strip_prefix", "strip_spaces", "trim_upper",
]
