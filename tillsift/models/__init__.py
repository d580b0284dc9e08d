"""Regression models of order amounts and demand."""
