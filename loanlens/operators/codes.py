"""Label encoding: integer codes for categories, in order of first appearance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanlens.functions.quoting import literal, quoted
from loanlens.functions.scalars import is_in
from loanlens.operators.columns import aggregate, derive_columns, melt, project
from loanlens.operators.joins import Lookup
from loanlens.operators.ordering import ascending, with_row_index

# Code for nulls and for categories missing from the code book.
UNKNOWN_CODE = -1

# Code books with up to this many entries are inlined as CASE expressions; larger ones are joined.
MAX_INLINE_CODES = 1000


def fit_code_book(
    rows: DataFrame, columns: Sequence[str], id_column: str, batch: str = "0"
) -> DataFrame:
    """Build a code book with ``code``, ``first_id`` and ``n_rows`` for each ``column_name`` and non-null ``category``.

    Codes start at 0 in order of first appearance. Rows are ordered by ``batch``, a low-cardinality expression
    such as the source table's index, and then by unique id, both ascending.
    """
    category_keys = ["column_name", "category"]
    long_df = melt(
        derive_columns(rows, {"_batch": batch}),
        ["_batch", id_column],
        columns,
        "category",
        "STRING",
    )
    batch_stats = aggregate(
        long_df.where("category IS NOT NULL"),
        [*category_keys, "_batch"],
        {"first_id": f"min({quoted(id_column)})", "n_rows": "count(*)"},
    )
    category_stats = aggregate(
        batch_stats,
        category_keys,
        {
            "_batch": "min(_batch)",
            "first_id": "min_by(first_id, _batch)",
            "n_rows": "sum(n_rows)",
        },
    )
    indexed_df = with_row_index(
        category_stats, ["column_name"], ascending("_batch", "first_id"), "code"
    )
    return indexed_df.selectExpr(
        *category_keys, "INT(code) AS code", "first_id", "n_rows"
    )


def encode(rows: DataFrame, code_book: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the values in ``columns`` with their codes. Supports batch and streaming DataFrames."""
    entries = project(
        code_book.where(is_in("column_name", *columns)),
        ["column_name", "category", "code"],
    )
    collected_entries = entries.limit(MAX_INLINE_CODES + 1).collect()
    if len(collected_entries) > MAX_INLINE_CODES:
        return _encode_by_joins(rows, entries, columns)
    cases = {
        name: [f"WHEN {quoted(name)} IS NULL THEN {UNKNOWN_CODE}"] for name in columns
    }
    for name, category, code in sorted(collected_entries, key=lambda entry: entry.code):
        cases[name].append(f"WHEN {quoted(name)} = {literal(category)} THEN {code}")
    return derive_columns(
        rows,
        {
            name: f"CASE {' '.join(branches)} ELSE {UNKNOWN_CODE} END"
            for name, branches in cases.items()
        },
    )


def _encode_by_joins(
    rows: DataFrame, entries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    for name in columns:
        codes_df = project(
            entries.where(f"column_name = {literal(name)}"),
            [],
            {name: "category", "_code": "code"},
        )
        rows = derive_columns(
            Lookup(codes_df, [name]).join_onto(rows),
            {name: f"coalesce(_code, {UNKNOWN_CODE})"},
        ).drop("_code")
    return rows
