"""Distributed tree learners, their tuning and evaluation, and the persisted scoring model."""
