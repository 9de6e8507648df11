from loanlens.operators.target_encoding import with_target_encoding
from tests.support import assert_rows

SCHEMA = "kind string, fold int, label int"


def test_encoding_uses_out_of_fold_rates_smoothed_towards_prior(table, either_route):
    rows = [
        ("a", 1, 1),
        ("a", 2, 0),
        (None, 1, 1),
        (None, 2, 1),
        ("", 1, 1),
        ("a", None, None),
        ("new", None, None),
    ]
    expected_rates = [
        (0 + 2 * 0.5) / 3,
        1.0,
        (1 + 2 * 0.5) / 3,
        1.0,
        0.5,
        (1 + 2 * 0.8) / 4,
        0.8,
    ]
    encoded_df = with_target_encoding(
        table(rows, SCHEMA), ["kind"], "label", n_folds=2, prior_rows=2
    )
    assert_rows(encoded_df, [(*row, rate) for row, rate in zip(rows, expected_rates)])


def test_encoding_does_not_leak_labels_from_same_fold(table):
    encoded_df = with_target_encoding(
        table([("a", 1, 1), ("a", None, None)], SCHEMA), ["kind"], "label", 2, 0
    )
    assert_rows(encoded_df, [("a", 1, 1, None), ("a", None, None, 1.0)])
