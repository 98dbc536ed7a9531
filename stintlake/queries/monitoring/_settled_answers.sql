-- The logged answers that have both a prediction and an outcome.
SELECT *, predicted - actual AS error FROM prediction_log WHERE isfinite(predicted) AND isfinite(actual)
