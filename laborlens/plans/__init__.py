"""Pipelines that turn raw tables into the study's tables."""
