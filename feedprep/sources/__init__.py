"""Inputs and outputs: log line tables, hourly file ranges, example CSV."""
