"""Predictive models and statistical profiles of service quality.

The predictive models take a `cutoff` date, train only on records paid or filed before it, and
return predictions alongside actual values for the remaining records. With no training data, they
log a warning and fall back to a neutral prediction.
"""
