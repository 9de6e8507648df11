"""Deliberately corrupted copies of the smallest sample tables, for edge-case tests."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

_TABLES_WITHOUT_KEY = "bureau_balance pos_cash_balance installments_payments credit_card_balance lineitem events".split()
_NON_NULL_PREFIXES = (
    "sk_id_",
    "line_",
    "file_name",
    "c_custkey",
    "o_orderkey",
    "l_orderkey",
    "event_id",
)
_FOREIGN_KEYS = ("sk_id_", "o_custkey", "user_id")
