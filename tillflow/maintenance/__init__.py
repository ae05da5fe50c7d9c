"""Batch jobs that repair, merge, compact and republish stored layers."""
