"""Forecasting models. Spark distributes series or rows across tasks; NumPy does the computation within each task."""
