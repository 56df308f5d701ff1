"""Per-row losses and probabilities for 0/1 labels. Results are finite for any finite score."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTRASTIVE_MARGIN = 0.8
# Probabilities are clipped this far from 0 and 1 before taking the logarithm.
PROBABILITY_CLIP = 2.0**-52


def sigmoid(margin: Column) -> Column:
    """Convert a margin (log odds) to the probability of label 1."""
    return 1 / (1 + F.exp(-margin))


def cross_entropy(margin: Column, target: Column) -> Column:
    """Compute ``ln(1 + exp(margin)) - target * margin`` without overflow."""
    return (
        F.greatest(margin, F.lit(0.0))
        - target * margin
        + F.log1p(F.exp(-F.abs(margin)))
    )


def log_loss(probability: Column, label: Column) -> Column:
    """Return the negative log of the clipped true-class probability."""
    true_class_probability = F.when(label == 1, probability).otherwise(1 - probability)
    return -F.log(_clip(true_class_probability, PROBABILITY_CLIP, 1 - PROBABILITY_CLIP))


def log_loss_from_margin(margin: Column, label: Column) -> Column:
    """Compute ``log_loss`` directly from the margin, avoiding the precision loss of ``1 - p``."""
    min_loss = -math.log1p(-PROBABILITY_CLIP)
    max_loss = -math.log(PROBABILITY_CLIP)
    return _clip(cross_entropy(margin, label), min_loss, max_loss)


def contrastive_loss(
    cosine: Column, label: Column, margin: float = CONTRASTIVE_MARGIN
) -> Column:
    """Return ``d**2 / 2`` for duplicates, else ``max(margin - d, 0)**2 / 2``, where ``d`` is the cosine distance."""
    distance = 1 - cosine
    error = F.when(label == 1, distance).otherwise(
        F.greatest(margin - distance, F.lit(0.0))
    )
    return 0.5 * F.pow(error, 2)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
