"""Feature spec and boosting parameters for the default risk models."""

from loanlens.modeling.design import FeatureSpec
from loanlens.modeling.params import BoostingParams
from loanlens.plans.applications.features import CATEGORY_COLUMNS
from loanlens.sources.schemas import APPLICANT_KEY, LABEL, EXTRA_ID_COLUMNS

DEFAULT_RISK_SPEC = FeatureSpec(
    APPLICANT_KEY, LABEL, CATEGORY_COLUMNS, ignored=EXTRA_ID_COLUMNS
)

# For the wide table: up to 10,000 rounds at a low learning rate, with early stopping.
FULL_BOOSTING_PARAMS = BoostingParams()

# The application features alone have few interactions, so shallower trees and a higher learning rate perform as well.
APPLICATION_BOOSTING_PARAMS = BoostingParams(
    round_budget=200, learning_rate=0.05, max_depth=3, min_child_samples=30
)

# Caps boosting in a tuning trial on the application features, as a multiple of the usual limit for a table of that size.
SEARCH_RANGE_FACTOR = 1.5
