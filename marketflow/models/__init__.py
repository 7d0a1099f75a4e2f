"""Recurrent forecasting and direction models stored as weight tables.

A model is one ``model_specs`` row plus ``model_tensors`` rows (name, shape,
row-major values). Scoring and training run inside Spark tasks with NumPy;
weights reach the executors as a broadcast of checked size.
"""
