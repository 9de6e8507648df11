"""Jobs that train, tune, evaluate and apply default risk models."""
