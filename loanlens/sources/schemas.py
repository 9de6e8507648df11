"""Declared schemas for the lender's eight raw input tables."""

APPLICANT_KEY = "sk_id_curr"
BUREAU_LOAN_KEY = "sk_id_bureau"
PREVIOUS_LOAN_KEY = "sk_id_prev"
LABEL = "target"

# Composite key of a loan in the payment and snapshot history tables, which have both IDs.
LOAN_KEYS = (APPLICANT_KEY, PREVIOUS_LOAN_KEY)

# Other IDs and exported row indexes that end up in feature tables by mistake. A row index can leak the label.
EXTRA_ID_COLUMNS = (BUREAU_LOAN_KEY, PREVIOUS_LOAN_KEY, "index", "level_0")

# Sentinel day offset meaning "unknown", "not yet" or "never".
SENTINEL_DAY = 365243

# Strings treated as null in CSV files.
NULL_STRINGS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# No job references these columns by name, so inputs may omit them. They are used as features when present.
OPTIONAL_COLUMNS = ("cnt_children", "region_rating")

Schema = dict[str, str]


def _parse_schema(ddl: str) -> Schema:
    return dict(column_def.split() for column_def in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


_APPLICATION_SCHEMA = {
    **_parse_schema(
        """sk_id_curr bigint, target int, name_contract_type string, code_gender string, flag_own_car string,
        flag_own_realty string, cnt_children int, amt_income_total double, amt_credit double, amt_annuity double,
        amt_goods_price double, name_type_suite string, name_income_type string, name_education_type string,
        name_family_status string, name_housing_type string, days_birth double, days_employed double,
        days_registration double, days_id_publish double, own_car_age double, flag_mobil int, flag_emp_phone int,
        flag_cont_mobile int, flag_phone int, flag_email int, occupation_type string, region_rating int,
        weekday_appr_process_start string, hour_appr_process_start int, live_region_not_work_region int,
        organization_type string, ext_source_1 double, ext_source_2 double, ext_source_3 double,
        commonarea_mode double, floorsmax_mode double, floorsmin_mode double, livingapartments_mode double,
        livingarea_mode double, nonlivingapartments_mode double, nonlivingarea_mode double, elevators_medi double,
        fondkapremont_mode string, housetype_mode string, wallsmaterial_mode string, emergencystate_mode string,
        days_last_phone_change double"""
    ),
    **{f"flag_document_{number}": "int" for number in range(2, 22)},
    **_parse_schema(
        "amt_req_credit_bureau_hour double, amt_req_credit_bureau_week double"
    ),
}

SCHEMAS: dict[str, Schema] = {
    "application_train": _APPLICATION_SCHEMA,
    "application_test": {
        name: dtype for name, dtype in _APPLICATION_SCHEMA.items() if name != LABEL
    },
    "bureau": _parse_schema(
        """sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string, days_credit double,
        days_credit_enddate double, days_enddate_fact double, days_credit_update double, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_overdue double, amt_credit_max_overdue double, amt_annuity double"""
    ),
    "bureau_balance": _parse_schema(
        "sk_id_bureau bigint, months_balance int, status string"
    ),
    "previous_application": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
        channel_type string, name_type_suite string, name_yield_group string, product_combination string,
        name_product_type string, name_client_type string, amt_application double, amt_credit double,
        amt_annuity double, amt_down_payment double, amt_goods_price double, rate_down_payment double,
        cnt_payment double, days_decision int, hour_appr_process_start int, days_first_drawing double,
        days_first_due double, days_last_due_1st_version double, days_last_due double, days_termination double"""
    ),
    "pos_cash_balance": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int"""
    ),
    "installments_payments": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, num_instalment_number int, days_instalment double,
        days_entry_payment double, amt_instalment double, amt_payment double"""
    ),
    "credit_card_balance": _parse_schema(
        """sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual double, amt_drawings_atm_current double, amt_drawings_current double,
        amt_drawings_pos_current double, amt_inst_min_regularity double, amt_payment_current double,
        amt_payment_total_current double, amt_recivable double, amt_total_receivable double,
        cnt_drawings_atm_current double, cnt_drawings_current double, cnt_drawings_pos_current double,
        sk_dpd int, sk_dpd_def int"""
    ),
}
