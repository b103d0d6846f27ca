"""Identify staff awards paid as loyalty points in point-of-sale data and match them to employees."""
