"""Orchestration of the nightly batch jobs."""
