"""Resumable pipelines that run several jobs in a fixed order."""
