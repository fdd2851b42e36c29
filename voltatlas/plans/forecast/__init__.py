"""Model stage: EV share prediction, evaluation and explanation, plus other office-level models."""
