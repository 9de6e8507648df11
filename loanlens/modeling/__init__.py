"""Cross-validated gradient-boosted trees for binary classification on any feature table."""
