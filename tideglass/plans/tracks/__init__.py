"""Vessel and aircraft tracks."""
