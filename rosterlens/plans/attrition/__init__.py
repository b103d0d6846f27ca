"""Attrition risk: a model trained on the previous pay round, risk ranks for both rounds, and related reports."""
