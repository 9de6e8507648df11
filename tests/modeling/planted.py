"""Synthetic feature data with a known signal, and a pairwise reference implementation of AUC."""

import numpy as np

from loanlens.modeling.design import FeatureSpec

DESIGN = FeatureSpec("id", "label", categories=["kind"])
SCHEMA = "id bigint, label int, level double, gap double, kind int, noise double, constant int"


def generate_labeled_rows(n_rows: int, seed: int = 5) -> list[tuple]:
    """Generate rows where risk rises with ``level``, a null ``gap`` and an odd ``kind``. Every tenth is unlabeled."""
    rng = np.random.default_rng(seed)
    rows = []
    for row_id in range(n_rows):
        level = rng.normal()
        is_missing = rng.random() < 0.3
        kind = int(rng.integers(-1, 4))
        label = int(
            rng.logistic() < 1.5 * level + 2 * is_missing + 2 * (kind % 2) - 3.5
        )
        gap = None if is_missing else rng.normal()
        rows.append(
            (
                row_id,
                None if row_id % 10 == 9 else label,
                level,
                gap,
                kind,
                rng.normal(),
                1,
            )
        )
    return rows


def pairwise_auc(labelled_scores) -> float | None:
    positive, negative = (
        np.array([s for label, s in labelled_scores if label == c and s is not None])
        for c in (1, 0)
    )
    if not len(positive) or not len(negative):
        return None
    return float(np.mean((np.sign(positive[:, None] - negative) + 1) / 2))
