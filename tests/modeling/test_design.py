import pytest

from loanlens.modeling.design import FeatureSpec
from loanlens.plans.scoring.schedules import DEFAULT_RISK_SPEC


def test_rejects_string_predictors(table):
    with pytest.raises(ValueError, match="name"):
        FeatureSpec("id", "label").predictor_names(
            table([], "id int, label int, name string")
        )


def test_excludes_id_and_index_columns_from_predictors(table):
    df = table(
        [],
        "sk_id_curr int, target int, index int, level_0 int, sk_id_prev int, sk_id_bureau int, x int",
    )
    assert DEFAULT_RISK_SPEC.predictor_names(df) == ["x"]
