"""Prediction, segmentation, forecasting and causal inference using Spark aggregations and MLlib.

Jobs that take ``output`` and ``train`` save each trained model in a new subdirectory of ``output`` and score with the
saved model. With ``train=False``, they score with the latest fully saved model from an earlier run.
"""
