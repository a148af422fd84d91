"""Forecasting, segmentation and recommendation models trained on the order history.

Jobs with a ``cutoff`` train only on data exported through that date, by default the previous
fiscal month end. They return the subsequent actuals alongside their predictions, so every run is
also an evaluation on held-out data.
"""
