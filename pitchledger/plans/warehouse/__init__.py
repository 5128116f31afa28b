"""Staging views, marts, data tests, dashboard queries, and the jobs that refresh them."""
