from loanlens.sources.csv_text import infer_types, parse_lines
from tests.support import assert_rows

SCHEMA = {"id": "bigint", "name": "string", "amount": "double"}
MALFORMED_REASON = "not 3 well-quoted fields"

# All lines are synthetic; the invalid ones are deliberately corrupted.
VALID_LINES = {
    "1,plain,2": (1, "plain", 2.0),
    '"+2","a, ""b""","-1.5e+05"': (2, 'a, "b"', -150000.0),
    "-9223372036854775808, padded ,NA": (-(2**63), " padded ", None),
    '4,"null",""': (4, None, None),
    "5,Null,": (5, "Null", None),
    '6,"""",0': (6, '"', 0.0),
    '7,"' + 'long ""text"", ' * 20_000 + '",1': (7, 'long "text", ' * 20_000, 1.0),
}
INVALID_LINES = {
    "1,a": MALFORMED_REASON,
    "1,a,2,": MALFORMED_REASON,
    '1,a"b,2': MALFORMED_REASON,
    '1,"a"b,2': MALFORMED_REASON,
    '1, "a",2': MALFORMED_REASON,
    '1,"a,2': MALFORMED_REASON,
    ",a,2": "id is missing",
    "1.0,a,2": "id is not a bigint",
    "9223372036854775808,a,2": "id is not a bigint",
    "١,a,2": "id is not a bigint",
    "1,a, 2": "amount is not a double",
    "1,a,2d": "amount is not a double",
    "1,a,2\n": "amount is not a double",
    "1,a,Infinity": "amount is not a double",
}


def test_parses_lines_strictly_and_reports_rejection_reasons(table):
    parsed_df = parse_lines(
        table([(line,) for line in VALID_LINES | INVALID_LINES], "line string"),
        "line",
        SCHEMA,
        ["id"],
    )
    expected = [(line, None, *values) for line, values in VALID_LINES.items()]
    expected += [
        (line, reason, None, None, None) for line, reason in INVALID_LINES.items()
    ]
    assert_rows(parsed_df, expected)


def test_single_nonconforming_value_widens_inferred_type(table):
    columns = {
        "integers": (["1", "-2"], "bigint"),
        "gap": (["1", None], "double"),
        "fraction": (["1", "-12.0"], "double"),
        "overflow": (["1", "9" * 20], "double"),
        "word": (["1", "one"], "string"),
        "nothing": ([None, None], "double"),
    }
    rows = [(name, field) for name, (fields, _) in columns.items() for field in fields]
    expected = [
        (name, dtype, 2 - fields.count(None), fields.count(None))
        for name, (fields, dtype) in columns.items()
    ]
    assert_rows(
        infer_types(table(rows, "name string, field string"), ["name"]), expected
    )
