"""Batch jobs, with one package per subject area.

In each package, the topic modules hold DataFrame transformations, ``jobs`` wires them to the
declared sources, and ``sql`` provides independent reference implementations for the tests.
"""
