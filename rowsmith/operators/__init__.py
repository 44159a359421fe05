"""Reusable, dataset-agnostic DataFrame operators, parameterised by column name."""
