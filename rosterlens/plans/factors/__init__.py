"""Attrition driver analysis of staff attributes: banding, weight of evidence and supervised binning."""
