"""Operators: functions from DataFrames to lazy DataFrames.

- :mod:`kestrel.operators.ratings`: rating statistics and item-to-item recommendations
- :mod:`kestrel.operators.attendance`: badge-log attendance reports
- :mod:`kestrel.operators.reports`: staff, people and customer reports
- :mod:`kestrel.operators.text`: word frequencies
- :mod:`kestrel.operators.graph`: degree, reachability and connected groups
- :mod:`kestrel.operators.splits`: train/test splits and their evaluation
- :mod:`kestrel.operators.approx`: sketch-based and pruned variants
"""
